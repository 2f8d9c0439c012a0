"""Record tables: one row per record id, stored so that a merge rewrites only part of the table.

A record's bucket follows from a hash of its id. Each bucket's rows lie in a
folder of their own for every time they were written::

    <table>/bucket=3/version=<time>_<id>/[year=2025/month=2/]part-...parquet
    <table>/_snapshots/<time>_<id>

A snapshot file lists the version that each bucket has. Writing it is the last
step, one rename, and readers follow the newest one: a stopped write stays
unseen and a rerun starts from the last whole state. Nothing is removed here;
old versions are for whoever owns the table to prune. One job at a time may
write to a table.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import GUID
from ..session import filesystem

PARTITIONS = ["year", "month"]
SNAPSHOTS = "_snapshots"


@dataclass(frozen=True)
class Snapshot:
    """A table's columns, its number of buckets, and the version of every bucket that has rows."""
    schema: dict
    buckets: int
    versions: dict[str, str]


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64(GUID), F.lit(buckets)).cast("int")


def snapshot(spark: SparkSession, table: str) -> Snapshot | None:
    """The newest whole state of the table (None before the first write)."""
    fs, folder = filesystem(spark, f"{table.rstrip('/')}/{SNAPSHOTS}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    names = [n for n in names if not n.startswith((".", "_"))]
    if not names:
        return None
    _, path = filesystem(spark, f"{table.rstrip('/')}/{SNAPSHOTS}/{names[-1]}")
    stream = fs.open(path)
    try:
        return Snapshot(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def read_records(spark: SparkSession, table: str, buckets: Collection[int] | None = None) -> DataFrame:
    """The table's rows, or those of some buckets only; filters on year and month prune folders."""
    state = snapshot(spark, table)
    if state is None:
        raise FileNotFoundError(f"no records under {table}")
    return read_versions(spark, table, StructType.fromJson(state.schema), {
        b: v for b, v in state.versions.items() if buckets is None or int(b) in buckets})


def read_versions(spark: SparkSession, table: str, schema: StructType, versions: dict[str, str]) -> DataFrame:
    """The rows of certain versions of buckets."""
    root = table.rstrip("/")
    paths = [f"{root}/bucket={b}/version={v}" for b, v in versions.items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)


def write_records(spark: SparkSession, rows: DataFrame, table: str, buckets: int, kept: dict[str, str] | None = None,
                  figures: dict[str, Column] | None = None, unstored: Collection[str] = ()) -> dict:
    """Write ``rows`` as new versions of their buckets; ``kept`` names the other buckets' versions that stay.

    ``figures`` are aggregates of the rows, worked out while they are written. Columns
    that only these need are named in ``unstored``.
    """
    root, stamp = table.rstrip("/"), f"{time.time_ns():020d}_{uuid.uuid4().hex}"
    folders = ["bucket", *[c for c in PARTITIONS if c in rows.columns]]
    staging = f"{root}/_staging_{stamp}"
    # a folder's rows come from few tasks, so it gets few files however many tasks there are
    placed, seen = rows.withColumn("bucket", bucket_of(buckets)).hint("rebalance", *folders), Observation()
    if figures:  # taken behind the shuffle: the rows of a task that runs again count once
        placed = placed.observe(seen, *[figure.alias(name) for name, figure in figures.items()])
    placed.drop(*unstored).write.partitionBy(*folders).parquet(staging)
    fs, staged = filesystem(spark, staging)
    versions = dict(kept or {})
    for status in fs.listStatus(staged):
        name = status.getPath().getName()
        if name.startswith("bucket="):
            _, parent = filesystem(spark, f"{root}/{name}")
            fs.mkdirs(parent)
            _rename(spark, f"{staging}/{name}", f"{root}/{name}/version={stamp}")
            versions[name.removeprefix("bucket=")] = stamp
    state = json.dumps(asdict(Snapshot(json.loads(rows.drop(*unstored).schema.json()), buckets, versions)))
    _, draft = filesystem(spark, f"{root}/{SNAPSHOTS}/_{stamp}")
    stream = fs.create(draft)
    stream.write(bytearray(state, "utf-8"))
    stream.close()
    _rename(spark, f"{root}/{SNAPSHOTS}/_{stamp}", f"{root}/{SNAPSHOTS}/{stamp}")
    return seen.get if figures else {}


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, old = filesystem(spark, source)
    _, new = filesystem(spark, target)
    if not fs.rename(old, new):
        raise OSError(f"could not rename {source} to {target}")
