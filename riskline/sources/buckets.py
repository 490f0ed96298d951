"""A store of Parquet tables that are kept in hash buckets and changed bucket by bucket.

Each change writes its rows to a new folder ``<root>/<table>/<load>/bucket=<n>/`` and then,
last, one commit record: the list of folders that make up every bucket from now on.
Readers take the newest record, so they see all of a change or nothing, and a change costs
as much as the buckets it touches.  Replaced folders stay on storage as history.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskline.sources.warehouse import COMMITS, TableStore, new_load_id

# Folders that a bucket may be appended to before it is written anew as one.
MAX_PIECES = 16


@dataclass
class Version:
    """What a commit record says: each bucket's folders, and the writer's own notes."""

    buckets: int
    pieces: dict[tuple[str, int], list[str]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


class BucketStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def current(self) -> Version | None:
        """The newest committed version; None when nothing was ever committed."""
        load = TableStore(self.spark, self.root).current_load()
        if load is None:
            return None
        rows = self.spark.read.parquet(f"{self.root}/{COMMITS}/{load}").orderBy("load").collect()
        version = Version(0)
        for row in rows:   # as many as there are buckets and their pieces, whatever their size
            if row["table"] is None:
                version.notes[row["load"]] = row["bucket"]
            else:
                version.pieces.setdefault((row["table"], row["bucket"]), []).append(row["load"])
        version.buckets = version.notes.pop("buckets")
        return version

    @staticmethod
    def bucket_of(key: Column, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def read(self, table: str, version: Version, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or only those of some ``buckets``."""
        wanted = None if buckets is None else set(buckets)
        paths = [f"{self.root}/{table}/{load}/bucket={bucket}" for (name, bucket), loads in version.pieces.items()
                 if name == table and (wanted is None or bucket in wanted) for load in loads]
        schema = self.schemas[table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, table: str, version: Version, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Let ``rows``, which carry their ``bucket`` (one of ``buckets``), be all there is of
        ``buckets``."""
        load, filled = self._write(table, rows)
        version.pieces |= {(table, bucket): [load] * (bucket in filled) for bucket in buckets}

    def append(self, table: str, version: Version, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Add ``rows``, which carry their ``bucket`` (one of ``buckets``, some of which may get
        none).  Buckets in many pieces are written anew as one."""
        full = {b for b in buckets if len(version.pieces.get((table, b), [])) >= MAX_PIECES}
        for bucket in full:
            rows = rows.unionByName(self.read(table, version, [bucket]).withColumn("bucket", F.lit(bucket)))
        load, filled = self._write(table, rows)
        for bucket in buckets:
            kept = [] if bucket in full else version.pieces.get((table, bucket), [])
            version.pieces[table, bucket] = [*kept, *[load] * (bucket in filled)]

    def _write(self, table: str, rows: DataFrame) -> tuple[str, set[int]]:
        """Write ``rows`` once; return their load and, from the names of its files, the buckets
        that got any."""
        load = new_load_id()
        columns = [*self.schemas[table].names, "bucket"]
        # One file a bucket, or several where a bucket is large.
        folder = f"{self.root}/{table}/{load}"
        rows.select(columns).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
        files = self.spark.read.schema(self.schemas[table]).parquet(folder).inputFiles()
        return load, {int(re.search(r"/bucket=(\d+)/[^/]+$", file)[1]) for file in files}

    def commit(self, version: Version) -> None:
        """Make ``version`` the current one, in one small file."""
        rows = [(table, bucket, load) for (table, bucket), loads in version.pieces.items() for load in loads]
        rows += [(None, value, name) for name, value in {**version.notes, "buckets": version.buckets}.items()]
        record = self.spark.createDataFrame(rows, "table string, bucket long, load string")
        record.coalesce(1).write.parquet(f"{self.root}/{COMMITS}/{new_load_id()}")
