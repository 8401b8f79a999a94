"""Parquet tables registered in the Spark catalog for SQL users and tools."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import percent_decode
from tierline.sources.columns import Columns, conform_to_schema, to_ddl, create_empty_df
from tierline.sources.parquet import (
    NULL_PARTITION,
    escape_partitions,
    rebalance_partitions,
    unescape_partitions,
)
from tierline.sources.records import from_records
from tierline.sources.scratch import new_scratch_folder

INVENTORY_SCHEMA = {
    "database_name": "string",
    "table_name": "string",
    "row_count": "bigint",
}
COLUMN_LISTING_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "position": "int",
    "data_type": "string",
}
COLUMN_STATISTICS_SCHEMA = {
    "column_name": "string",
    "data_type": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "min_value": "string",
    "max_value": "string",
    "distinct_count": "bigint",
}


@dataclass(frozen=True)
class Database:
    """A database in the session catalog. Methods take unqualified table names."""

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Return a temporary database, not yet created, whose files are deleted on exit."""
        return cls(spark, f"tierline_{uuid4().hex}", new_scratch_folder(spark))

    def create(
        self,
        tables: Mapping[str, Columns] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create the database and the given tables if they do not exist."""
        location_clause = "LOCATION :location" if self.location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` {location_clause}",
            args={"location": self.location},
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        for table, schema in (tables or {}).items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({to_ddl(schema)}) "
                f"USING parquet {partition_clause}"
            )

    def require(self, *tables: str) -> None:
        """Raise ``LookupError`` if the database or any of the given tables does not exist."""
        if not self.spark.catalog.databaseExists(self.name):
            raise LookupError(f"there is no database {self.name}")
        missing = sorted(set(tables) - set(self.table_names()))
        if missing:
            raise LookupError(f"{self.name} lacks the tables {', '.join(missing)}")

    def table_names(self, pattern: str = "*") -> list[str]:
        """List the tables and permanent views matching ``pattern``, where ``*`` is a wildcard."""
        statement = f"SHOW TABLES IN `{self.name}` LIKE :pattern"
        tables = self.spark.sql(statement, args={"pattern": pattern}).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def load(self, table: str, rows: DataFrame, append: bool = False) -> None:
        """Insert into an existing table by column name, overwriting unless ``append`` is set."""
        name = self.full_name(table)
        conformed_df = conform_to_schema(rows, dict(self.spark.table(name).dtypes))
        _prepare_partitioned_write(
            conformed_df, self._partition_columns(table)
        ).write.insertInto(name, not append)

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace a table with the schema and data of ``rows``."""
        self.create()
        _prepare_partitioned_write(rows, partition_by).write.saveAsTable(
            self.full_name(table), "parquet", "overwrite", list(partition_by)
        )

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        df = self.spark.table(self.full_name(table))
        return unescape_partitions(df, self._partition_columns(table))

    def list_columns(self) -> DataFrame:
        """Return catalog metadata for every column of every table (``COLUMN_LISTING_SCHEMA``)."""
        records = [
            dict(zip(COLUMN_LISTING_SCHEMA, (table, name, position, data_type)))
            for table in self.table_names()
            for position, (name, data_type) in enumerate(
                self.read(table).dtypes, start=1
            )
        ]
        return from_records(self.spark, records, COLUMN_LISTING_SCHEMA)

    def list_partitions(self, table: str) -> DataFrame:
        """Return a table's typed partition values using only catalog metadata."""
        partition_by = self._partition_columns(table)
        types = dict(self.read(table).dtypes)
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.full_name(table)}")
        values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        typed_cols = {
            name: F.nullif(percent_decode(values[name]), F.lit(NULL_PARTITION)).cast(
                types[name]
            )
            for name in partition_by
        }
        return unescape_partitions(
            partitions_df.withColumns(typed_cols).select(*typed_cols), partition_by
        )

    def analyze(self, table: str) -> None:
        """Compute statistics for all columns in one pass and store them for the optimizer."""
        self.spark.sql(
            f"ANALYZE TABLE {self.full_name(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def column_statistics(self, table: str) -> DataFrame:
        """Return the statistics stored by :meth:`analyze`. Only distinct counts are approximate."""
        row_count = self._describe(table).get("statistics", {}).get("num_rows")
        records = []
        for column in self.read(table).columns:
            describe_df = self.spark.sql(
                f"DESCRIBE EXTENDED {self.full_name(table)} `{column}`"
            )
            metadata = {
                name: value for name, value in describe_df.collect() if value != "NULL"
            }
            stats = (
                metadata.get(name)
                for name in ("num_nulls", "min", "max", "distinct_count")
            )
            values = (column, metadata["data_type"], row_count, *stats)
            records.append(dict(zip(COLUMN_STATISTICS_SCHEMA, values, strict=True)))
        return from_records(self.spark, records, COLUMN_STATISTICS_SCHEMA)

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.name}`.`{table}`"

    def _describe(self, table: str) -> dict:
        describe_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        )
        return json.loads(describe_df.first()[0])

    def _partition_columns(self, table: str) -> list[str]:
        return self._describe(table).get("partition_columns", [])


def list_databases(spark: SparkSession, pattern: str = "*") -> list[str]:
    """List databases matching ``pattern``: ``*`` is a wildcard and ``|`` separates alternatives."""
    databases_df = spark.sql("SHOW DATABASES LIKE :pattern", args={"pattern": pattern})
    return sorted(row[0] for row in databases_df.collect())


def build_inventory(spark: SparkSession, pattern: str = "*") -> DataFrame:
    """Return the row count of each table in the matching databases (``INVENTORY_SCHEMA``).

    An empty database produces one row with a null table name and row count.
    """
    dfs = [create_empty_df(spark, INVENTORY_SCHEMA)]
    for name in list_databases(spark, pattern):
        database, database_col = Database(spark, name), F.lit(name).alias(
            "database_name"
        )
        count_dfs = [
            spark.table(database.full_name(table)).agg(
                database_col,
                F.lit(table).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for table in database.table_names()
        ]
        dfs += count_dfs or [spark.range(1, numPartitions=1).select(database_col)]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _prepare_partitioned_write(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    if not partition_by:
        return rows
    return rebalance_partitions(escape_partitions(rows, partition_by), partition_by)
