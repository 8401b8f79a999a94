"""Publish versioned tables as views in the Spark catalog.

A table's data folder holds all its versions, so it cannot be queried directly. Instead, a
permanent view selects the current partitions from an external table over that folder. Each
version gets a new external table so that no session reads it through a stale file listing.
"""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from tierline.sources.catalog import Database
from tierline.sources.columns import to_ddl, quoted
from tierline.sources.files import qualify_path
from tierline.sources.parquet import NULL_PARTITION, build_unescape_sql
from tierline.sources.table import WRITE, Table, TableVersion


def publish_view(
    table: Table, database: Database, name: str, storage_db: Database
) -> None:
    """Publish the latest version as view ``name``, backed by an external table in ``storage_db``."""
    spark, snapshot = table.spark, table.version()
    database.create()
    storage_db.create()
    prefix = f"{database.name}__{name}__".lower()
    stale_tables = storage_db.table_names(f"{prefix}*")
    if snapshot.folders:
        external_table = storage_db.full_name(prefix + uuid4().hex[:12])
        schema_ddl = to_ddl({**snapshot.columns, WRITE: "string"})
        location = _text(qualify_path(spark, table.data_path))
        spark.sql(
            f"CREATE TABLE {external_table} ({schema_ddl}) USING parquet LOCATION {location}"
        )
        select_exprs = (
            _build_column_sql(snapshot, column) for column in snapshot.columns
        )
        predicate = " OR ".join(
            _build_partition_predicate(snapshot, folder) for folder in snapshot.folders
        )
        query = (
            f"SELECT {', '.join(select_exprs)} FROM {external_table} WHERE {predicate}"
        )
    else:
        null_exprs = (
            f"CAST(NULL AS {data_type}) {quoted(column)}"
            for column, data_type in snapshot.columns.items()
        )
        query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
    spark.sql(f"CREATE OR REPLACE VIEW {database.full_name(name)} AS {query}")
    for table_name in stale_tables:
        if table_name.rpartition("__")[0] + "__" == prefix:
            # Dropping an external table removes only its catalog entry, not its files.
            spark.sql(f"DROP TABLE IF EXISTS {storage_db.full_name(table_name)}")


def _build_column_sql(snapshot: TableVersion, column: str) -> str:
    is_escaped = (
        column in snapshot.partition_by and snapshot.columns[column] == "string"
    )
    return (
        f"{build_unescape_sql(column)} AS {quoted(column)}"
        if is_escaped
        else quoted(column)
    )


def _build_partition_predicate(snapshot: TableVersion, folder: str) -> str:
    """Convert a folder path to a predicate on the partition columns, for partition pruning."""
    conditions = []
    for segment in folder.split("/"):
        column, value = map(unquote, segment.split("=", 1))
        literal = "NULL" if value == NULL_PARTITION else _text(value)
        data_type = snapshot.columns.get(column, "string")
        conditions.append(f"{quoted(column)} <=> CAST({literal} AS {data_type})")
    return " AND ".join(conditions)


def _text(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
