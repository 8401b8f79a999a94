"""A data lake that stores tables, job state and the run log under one root folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import files
from tierline.sources.catalog import Database
from tierline.sources.journal import Journal
from tierline.sources.run_log import RunLog
from tierline.sources.scratch import new_scratch_folder
from tierline.sources.table import Table
from tierline.sources.views import publish_view

_STORAGE_DATABASE = "lake_files"


@dataclass(frozen=True)
class Lake:
    """A data lake with tables named ``layer.table`` and stored in ``<root>/<layer>/<table>``.

    Layers, tables and logs are created on first write. All state is stored under the root, so
    another application can open it and resume processing.

    Every write also updates the table's entry in the session catalog, where each layer is a
    database prefixed with ``catalog_prefix``. A prefix of ``None`` disables catalog registration.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = ""

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Lake:
        """Return an empty temporary lake on shared storage, deleted on application exit."""
        prefix = f"tierline_{uuid4().hex[:12]}_" if in_catalog else None
        return cls(spark, new_scratch_folder(spark), prefix)

    @property
    def log(self) -> RunLog:
        """The log of all runs that wrote to this lake."""
        return RunLog(self.spark, f"{self.root}/control/run_log")

    def journal(self, name: str) -> Journal:
        """Return the job state journal with the given name."""
        return Journal(self.spark, f"{self.root}/control/journals/{name}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/control/streams/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table by name, whether or not it exists yet."""
        layer, table = name.split(".")
        on_commit = (
            None if self.catalog_prefix is None else partial(self.register, name)
        )
        return Table(
            self.spark, f"{self.root}/{layer}/{table}", partition_by, on_commit
        )

    def database(self, layer: str) -> Database:
        """Return a layer's database in the catalog, whether or not it exists yet."""
        if self.catalog_prefix is None:
            raise LookupError(f"the lake at {self.root} is kept out of the catalog")
        location = files.qualify_path(
            self.spark, f"{self.root}/control/databases/{layer}"
        )
        return Database(self.spark, self.catalog_prefix + layer, location)

    def register(self, *names: str) -> None:
        """Register or refresh existing tables in the session catalog. Defaults to all tables."""
        for name in names or self.table_names():
            layer, table = name.split(".")
            storage_db = self.database(_STORAGE_DATABASE)
            publish_view(self.table(name), self.database(layer), table, storage_db)

    def table_names(self) -> list[str]:
        """List the tables that have been written."""
        version_folders = files.find(self.spark, self.root, "*/*/versions")
        names = (".".join(folder.split("/")[:2]) for folder in version_folders)
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def create_views(self) -> None:
        """Create a temporary view ``<layer>_<table>`` over the latest version of each table."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, log the outcome and read back the committed version."""
        table = self.table(name)
        return table.read(self.log.record(name, lambda: table.replace(df)).version)
