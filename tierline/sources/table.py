"""Versioned Parquet tables.

Each write creates a new folder, ``data/write=<id>``, and then commits a record to ``versions``
listing the folders that make up the table. Data files are never modified or deleted, so an
interrupted job leaves the previous version intact, a job can read the table it overwrites, and
versions share unchanged partitions. A table supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import format_timestamp, utc_now
from tierline.sources import files
from tierline.sources.columns import Columns, conform_to_schema, to_ddl, create_empty_df
from tierline.sources.journal import Journal
from tierline.sources.parquet import unescape_partitions, write_new_folder
from tierline.steps import run_concurrently

# Metadata columns holding a row's location, as URL-encoded paths relative to the data folder.
FOLDER_COLUMN = "_folder"
FILE_COLUMN = "_file"

HISTORY_SCHEMA = {
    "version": "int",
    "operation": "string",
    "rows_affected": "bigint",
    "row_count": "bigint",
    "committed_at": "timestamp_ntz",
}

# The top-level partition column of the data files.
WRITE = "write"


class UnknownVersionError(LookupError):
    """The table or the requested version does not exist."""


class BatchOriginMismatchError(RuntimeError):
    """A writer's batch numbering has restarted, so its committed batches cannot be identified."""


class BatchId(NamedTuple):
    """Idempotency key for a write. Positions increase monotonically for each writer.

    ``origin`` identifies the source of the positions, such as a specific streaming checkpoint.
    """

    writer: str
    position: int | str
    origin: str | None = None


class WriteMetrics(NamedTuple):
    """Row counts for a write operation.

    An updated row counts as both removed and added; a row copied unchanged counts as neither.
    ``added`` defaults to the number of rows written.
    """

    operation: str
    removed: int = 0
    added: int | None = None


class TableVersion(NamedTuple):
    """A table snapshot and the metadata of the commit that produced it.

    ``inputs`` lists all named inputs appended so far. After a merge, ``merged`` is the write
    folder that contains only the incoming rows.
    """

    version: int
    operation: str
    committed_at: str
    columns: dict[str, str]
    partition_by: list[str]
    folders: list[str]
    positions: dict[str, int | str]
    rows_affected: int = 0
    rows_removed: int = 0
    row_count: int = 0
    origins: dict[str, str | None] = {}
    inputs: list[str] = []
    merged: str | None = None

    def includes(self, batch_id: BatchId) -> bool:
        """Return whether the batch was committed in or before this version."""
        if (
            batch_id.writer not in self.positions
            or self.origins.get(batch_id.writer) != batch_id.origin
        ):
            return False
        return self.positions[batch_id.writer] >= batch_id.position


class Table:
    """A versioned Parquet table. ``partition_by`` is fixed when the table is created.

    ``on_commit`` is called after each new version is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._on_commit = on_commit
        self._partition_by = list(partition_by)
        self.data_path = f"{path}/data"
        self._versions = Journal(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._versions.size() > 0

    def row_count(self) -> int:
        """Return the row count from metadata, or 0 if the table does not exist."""
        return self._latest().row_count

    def version(self, number: int | None = None) -> TableVersion:
        """Return the metadata of a version, by default the latest."""
        count = self._versions.size()
        if count == 0:
            raise UnknownVersionError(f"there is no table at {self.path}")
        if number is not None and not 0 <= number < count:
            raise UnknownVersionError(
                f"{self.path} has versions 0 to {count - 1}, not {number}"
            )
        return TableVersion(
            **self._versions.get(count - 1 if number is None else number)
        )

    def position(self, writer: str) -> int | str | None:
        """Return the position of the last batch committed by ``writer``, if any."""
        return self._latest().positions.get(writer)

    def written(self, batch_id: BatchId | None) -> TableVersion | None:
        """Return the version that committed a batch, or ``None`` if it is not yet committed."""
        if (
            batch_id is None
            or batch_id.writer not in (latest := self._latest()).positions
        ):
            return None
        if latest.origins.get(batch_id.writer) != batch_id.origin:
            raise BatchOriginMismatchError(
                f"{batch_id.writer} has another checkpoint than the one that filled {self.path}; "
                "restore that one, or reset the table to rebuild it"
            )
        if not latest.includes(batch_id):
            return None
        versions = range(latest.version)
        return self.version(
            bisect_left(
                versions, True, key=lambda n: self.version(n).includes(batch_id)
            )
        )

    def history(self) -> DataFrame:
        """Return the commit history with timestamps and row counts."""
        return self._versions.read(HISTORY_SCHEMA)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. Later writes don't affect the result."""
        snapshot = self.version(version)
        return self._scan(snapshot, snapshot.folders)

    def located(self) -> DataFrame:
        """Read the latest version with row locations in ``FOLDER_COLUMN`` and ``FILE_COLUMN``."""
        snapshot = self.version()
        return self._scan(snapshot, snapshot.folders, _file_location_columns(snapshot))

    def data_files(self) -> DataFrame:
        """List current files from storage: ``FOLDER_COLUMN``, ``FILE_COLUMN``, ``size_in_bytes``."""
        snapshot = self.version()
        files_df = create_empty_df(self.spark, {"length": "bigint"})
        if snapshot.folders:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            files_df = reader.load(self._paths(snapshot.folders))
        return files_df.select(
            *_file_location_columns(snapshot), F.col("length").alias("size_in_bytes")
        )

    def difference(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added between two versions.

        A row may appear in both results, in which case it cancels out. If every commit in the
        range is a merge, only replaced and incoming rows are read, skipping unchanged rows.
        """
        before = self.version(from_version)
        after = self.version(to_version)
        commits = [
            self.version(number) for number in range(from_version + 1, to_version + 1)
        ]
        if commits and all(commit.merged for commit in commits):
            replaced_paths = [
                self._replaced(commit.merged)
                for commit in commits
                if commit.rows_removed
            ]
            if all(files.exists(self.spark, path) for path in replaced_paths):
                incoming_partitions = self._partitions(
                    after, (commit.merged for commit in commits)
                )
                reader = self.spark.read.schema(to_ddl(after.columns))
                removed_df = (
                    reader.parquet(*replaced_paths)
                    if replaced_paths
                    else self._scan(after, [])
                )
                return removed_df, self._scan(after, incoming_partitions)
        old_partitions = self._partitions(
            before, set(before.folders) - set(after.folders)
        )
        new_partitions = self._partitions(
            after, set(after.folders) - set(before.folders)
        )
        return self._scan(before, old_partitions - new_partitions), self._scan(
            after, new_partitions - old_partitions
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders not referenced by the latest ``keep_versions`` versions.

        Includes folders orphaned by failed writes. They can be deleted externally while no job
        is writing to the table. Retain any versions that readers, releases and materialized
        aggregates still reference.
        """
        latest = self.version()
        unused_partitions = self._partitions(
            latest, files.find(self.spark, self.data_path, f"{WRITE}=*")
        )
        unused_merge_folders = set(
            files.find(self.spark, self._replaced(""), f"{WRITE}=*")
        )
        for snapshot in map(
            self.version, range(latest.version + 1)[-max(keep_versions, 1) :]
        ):
            unused_partitions -= self._partitions(latest, snapshot.folders)
            unused_merge_folders.discard(snapshot.merged)
        return [
            *map(self._replaced, sorted(unused_merge_folders)),
            *self._paths(unused_partitions),
        ]

    def create(self, columns: Columns) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            now = format_timestamp(utc_now())
            initial_version = TableVersion(
                0, "CREATE", now, dict(columns), self._partition_by, [], {}
            )
            self._record(initial_version)

    def reset(self) -> TableVersion:
        """Truncate the table and clear its writer and input tracking so it can be reloaded."""
        latest = self.version()._replace(positions={}, origins={}, inputs=[])
        return self._advance(
            latest, latest.columns, [], WriteMetrics("DELETE", latest.row_count, 0)
        )

    def replace(
        self, df: DataFrame, batch_id: BatchId | None = None, operation: str = "WRITE"
    ) -> TableVersion:
        """Overwrite the entire table with ``df``."""
        if committed_version := self.written(batch_id):
            return committed_version
        latest = self._latest()
        return self._commit(
            latest, df, [], WriteMetrics(operation, removed=latest.row_count), batch_id
        )

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, inputs: Sequence[str] = ()
    ) -> TableVersion:
        """Append rows, matching columns by name and creating the table if needed.

        New columns are added to the schema and read as null in existing rows; type changes are
        rejected. The names in ``inputs`` are committed atomically with the rows.
        """
        if committed_version := self.written(batch_id):
            return committed_version
        latest = self._latest()
        for name, data_type in df.dtypes:
            if latest.columns.get(name, data_type) != data_type:
                raise TypeError(
                    f"{name} is stored as {latest.columns[name]}, not {data_type}"
                )
        if latest.columns and df.columns != list(latest.columns):
            df = create_empty_df(self.spark, latest.columns).unionByName(
                df, allowMissingColumns=True
            )
        latest = latest._replace(inputs=[*latest.inputs, *inputs])
        return self._commit(latest, df, latest.folders, WriteMetrics("WRITE"), batch_id)

    def rewrite(
        self,
        folders: Collection[str],
        df: DataFrame,
        metrics: WriteMetrics,
        batch_id: BatchId | None = None,
    ) -> TableVersion:
        """Replace ``folders`` (``FOLDER_COLUMN`` values) with ``df``, keeping all other folders."""
        latest = self.version()
        retained_folders = self._without(latest, folders)
        return self._commit(
            latest,
            conform_to_schema(df, latest.columns),
            retained_folders,
            metrics,
            batch_id,
        )

    def merge(
        self,
        folders: Collection[str],
        replaced_df: DataFrame,
        unchanged_df: DataFrame,
        incoming_df: DataFrame,
        batch_id: BatchId | None = None,
    ) -> TableVersion:
        """Rewrite ``folders``, removing ``replaced_df`` and adding ``incoming_df``.

        ``folders`` are the ``FOLDER_COLUMN`` values that hold ``replaced_df`` and ``unchanged_df``.
        The three DataFrames are stored separately so :meth:`difference` can read only the changes.
        """
        latest = self.version()
        active_folders = self._without(latest, folders)
        merge_folder = _generate_write_folder_name(latest)
        unchanged_folder = _generate_write_folder_name(latest)
        rebalanced_df = replaced_df.hint("rebalance")

        def write_folder(df: DataFrame, folder: str) -> int:
            conformed_df = conform_to_schema(df, latest.columns)
            return write_new_folder(
                conformed_df, f"{self.data_path}/{folder}", latest.partition_by
            )

        num_added, num_unchanged, num_removed = run_concurrently(
            self.spark,
            lambda: write_folder(incoming_df, merge_folder),
            lambda: write_folder(unchanged_df, unchanged_folder) if folders else 0,
            lambda: (
                write_new_folder(rebalanced_df, self._replaced(merge_folder))
                if folders
                else 0
            ),
        )
        active_folders += [
            folder
            for folder, count in (
                (unchanged_folder, num_unchanged),
                (merge_folder, num_added),
            )
            if count
        ]
        metrics = WriteMetrics("MERGE", num_removed, num_added)
        return self._advance(
            latest, latest.columns, active_folders, metrics, batch_id, merge_folder
        )

    def _without(self, latest: TableVersion, folders: Collection[str]) -> list[str]:
        removed_folders = set(map(unquote, folders))
        writes_to_expand = (set(latest.folders) - removed_folders) & {
            path.split("/")[0] for path in removed_folders
        }
        active_folders = (set(latest.folders) - writes_to_expand) | self._partitions(
            latest, writes_to_expand
        )
        if not removed_folders <= active_folders:
            raise RuntimeError(
                f"another job changed {self.path} meanwhile; run this one again"
            )
        return sorted(active_folders - removed_folders)

    def _commit(
        self,
        latest: TableVersion,
        df: DataFrame,
        retained_folders: list[str],
        metrics: WriteMetrics,
        batch_id: BatchId | None,
    ) -> TableVersion:
        folder = _generate_write_folder_name(latest)
        num_written = write_new_folder(
            df, f"{self.data_path}/{folder}", latest.partition_by
        )
        if metrics.added is None:
            metrics = metrics._replace(added=num_written)
        folders = [*retained_folders, folder] if num_written else retained_folders
        return self._advance(latest, dict(df.dtypes), folders, metrics, batch_id)

    def _advance(
        self,
        latest: TableVersion,
        columns: dict[str, str],
        folders: list[str],
        metrics: WriteMetrics,
        batch_id: BatchId | None = None,
        merge_folder: str | None = None,
    ) -> TableVersion:
        version = latest._replace(
            version=latest.version + 1,
            operation=metrics.operation,
            committed_at=max(format_timestamp(utc_now()), latest.committed_at),
            columns=columns,
            folders=folders,
            positions=latest.positions
            | ({batch_id.writer: batch_id.position} if batch_id else {}),
            origins=latest.origins
            | ({batch_id.writer: batch_id.origin} if batch_id else {}),
            rows_affected=(
                metrics.removed if metrics.operation == "DELETE" else metrics.added
            ),
            rows_removed=metrics.removed,
            row_count=latest.row_count - metrics.removed + metrics.added,
            merged=merge_folder,
        )
        return self._record(version)

    def _record(self, version: TableVersion) -> TableVersion:
        self._versions.add(version._asdict(), version.version)
        if self._on_commit:
            self._on_commit()
        return version

    def _replaced(self, merge_folder: str) -> str:
        return f"{self.path}/replaced/{merge_folder}"

    def _latest(self) -> TableVersion:
        """Return the latest version, or an empty version -1 if the table does not exist."""
        record = self._versions.last()
        return (
            TableVersion(**record)
            if record
            else TableVersion(-1, "", "", {}, self._partition_by, [], {})
        )

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.data_path}/{folder}" for folder in sorted(folders)]

    def _partitions(self, snapshot: TableVersion, folders: Iterable[str]) -> set[str]:
        """Expand top-level write folders into their partition folders."""
        partition_glob = "/*=*" * len(snapshot.partition_by)
        partitions = set()
        for folder in folders:
            if partition_glob and "/" not in folder:
                partitions.update(
                    files.find(self.spark, self.data_path, folder + partition_glob)
                )
            else:
                partitions.add(folder)
        return partitions

    def _scan(
        self,
        snapshot: TableVersion,
        folders: Collection[str],
        extra_columns: Sequence[Column] = (),
    ) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(
                to_ddl({**snapshot.columns, WRITE: "string"})
            )
            df = reader.option("basePath", self.data_path).parquet(
                *self._paths(folders)
            )
        else:
            df = create_empty_df(self.spark, snapshot.columns)
        return unescape_partitions(
            df.select(*snapshot.columns, *extra_columns), snapshot.partition_by
        )


def filter_by_folders(df: DataFrame, folders: Iterable[str]) -> DataFrame:
    """Filter the result of :meth:`Table.located` to ``folders`` without opening other files."""
    return df.filter(F.col(FOLDER_COLUMN).isin(*folders)).drop(
        FOLDER_COLUMN, FILE_COLUMN
    )


def _generate_write_folder_name(latest: TableVersion) -> str:
    return f"{WRITE}=v{latest.version + 1}-{uuid4().hex[:12]}"


def _file_location_columns(snapshot: TableVersion) -> list[Column]:
    """Build columns for each file's folder and path, relative to the table's data folder."""
    path = F.col("_metadata.file_path") if snapshot.folders else F.lit("")
    depth = 1 + len(snapshot.partition_by)
    relative_path = F.substring_index(path, "/", -(depth + 1))
    return [
        F.substring_index(relative_path, "/", depth).alias(FOLDER_COLUMN),
        relative_path.alias(FILE_COLUMN),
    ]
