"""A versioned, all-or-nothing store for a set of Parquet tables.

Spark has no multi-table transaction on plain Parquet, so a load is published in two
steps:

1. every table is written to a new folder ``<root>/<table>/<load_id>/`` (parents
   before children), invisible to readers;
2. one commit record ``<root>/_commits/<load_id>/`` is written last.

Readers resolve the newest committed ``load_id`` and read exactly that folder, so a
load that fails half-way leaves the previous tables in force, and a rerun with the same
input publishes identical tables.  Earlier loads stay on storage as history.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_load_id() -> str:
    """Sortable and unique: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_load(self) -> str | None:
        """The newest committed load, or None when nothing was ever committed.

        Commit folders are named by their sortable load id, so the newest is found from
        the file listing alone (the ``binaryFile`` source with only ``path`` selected
        reads no file contents); a half-written record has no data file yet.
        """
        try:
            files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                     .option("recursiveFileLookup", "true").load(f"{self.root}/{COMMITS}"))
        except AnalysisException:
            return None
        load_id = F.regexp_extract("path", f"/{COMMITS}/([^/]+)/[^/]+$", 1)
        row = files.select(load_id.alias("load_id")).agg(F.max("load_id").alias("load_id")).first()
        return row["load_id"] if row and row["load_id"] else None

    def path(self, table: str, load_id: str) -> str:
        return f"{self.root}/{table}/{load_id}"

    def read(self, table: str, schema=None) -> DataFrame | None:
        load = self.current_load()
        if load is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, load))

    def stage(self, tables: list[tuple[str, DataFrame]], apart_by: str | None = None) -> str:
        """Write ``tables`` in the given order into a new load that readers do not see
        until it is committed.  Rows that differ in column ``apart_by`` go to folders of
        their own, ``<apart_by>=<value>``."""
        load_id = new_load_id()
        for name, df in tables:
            writer = df.write.mode("errorifexists")
            (writer.partitionBy(apart_by) if apart_by else writer).parquet(self.path(name, load_id))
        return load_id

    def read_staged(self, table: str, load_id: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table, load_id))

    def commit(self, load_id: str, names: list[str]) -> None:
        """Make a staged load the current one (one small record, written last)."""
        record = self.spark.range(1).select(
            F.lit(load_id).alias("load_id"),
            F.lit(",".join(names)).alias("tables"),
            F.localtimestamp().alias("committed_at"),
        )
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{COMMITS}/{load_id}")

    def publish(self, tables: list[tuple[str, DataFrame]], apart_by: str | None = None) -> str:
        """Write ``tables`` in the given order, then commit them together."""
        load_id = self.stage(tables, apart_by)
        self.commit(load_id, [name for name, _ in tables])
        return load_id

    def create_if_absent(self, schemas: dict) -> bool:
        """Publish empty tables with the given schemas when nothing was ever committed;
        leave an existing load alone.  Returns True when the tables were created."""
        if self.current_load() is not None:
            return False
        self.publish([(name, self.spark.createDataFrame([], schema)) for name, schema in schemas.items()])
        return True

    def row_counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) of the committed tables; 0 when nothing is committed."""
        load = self.current_load()
        parts = []
        for name in names:
            if load is None:
                part = self.spark.range(1).select(F.lit(name).alias("table_name"),
                                                  F.lit(0).cast("long").alias("row_count"))
            else:
                part = self.spark.read.parquet(self.path(name, load)).agg(
                    F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
