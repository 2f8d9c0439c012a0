"""Monthly export -> clean observation table, quality counts, and upserts.

The clean table holds one row per record (``global_unique_identifier``), its
latest edit, partitioned by observation year and month, so event reports prune
to the months of their windows. It is a record table (see ``records``): a merge
rewrites only the buckets that its records fall in.

Other tables are versioned folders. A write goes to a staging folder inside the
table and is renamed into place as a new version (an atomic directory rename
on HDFS-like stores); readers take the newest complete version. A stopped run
leaves no partial version, a rerun gives the same result, and no earlier
version is ever removed here: pruning old versions is a retention decision
for whoever owns the table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import EDITED, GUID, SEI
from ..operators.clean import latest_versions, single_and_repeated
from ..session import filesystem
from .records import bucket_of, read_records, snapshot, write_records
from .tables import OBSERVATIONS, read_table

# Fields a row cannot be used without.
REQUIRED = [GUID, SEI, "observer_id", "observation_date"]
TEXT_FIELDS = [f.name for f in OBSERVATIONS.fields if f.dataType.simpleString() == "string"]
WHITE_SPACE = " \t\n\r\x0b\x0c"
ROWS_PER_BUCKET = 100_000_000  # of the clean table
RECORD_BUCKETS = 16  # of a table that begins with a merge
INGEST_COLUMNS = [GUID, SEI, "observer_id", "common_name", "category", "observation_count", "breeding_code",
                  "county", "time_observations_started", EDITED, "observation_date", "year", "month", "group_id"]


@dataclass
class IngestCounts:
    read: int
    dropped: int
    kept: int


def stripped(column: str) -> Column:
    """Text without white space at its ends."""
    return F.trim(F.col(column), F.lit(WHITE_SPACE))


def normalise(export: DataFrame) -> DataFrame:
    """Blank text becomes null; breeding codes are trimmed. Nothing else changes."""
    # a text is blank if nothing is left behind its leading white space: cheaper than a trim of both ends
    text = {c: F.when(F.ltrim(F.col(c), F.lit(WHITE_SPACE)) != "", stripped(c) if c == "breeding_code" else F.col(c))
            for c in TEXT_FIELDS}
    return export.withColumns(text)


def has_required() -> Column:
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_derived(rows: DataFrame) -> DataFrame:
    """Rows with the columns that the clean table adds to the export's."""
    return (rows.withColumn("year", F.year("observation_date").cast("int"))
            .withColumn("month", F.month("observation_date").cast("int"))
            .withColumn("group_id", F.coalesce("group_identifier", SEI)))


def clean_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows): latest version per record among rows with the required fields."""
    norm = normalise(export)
    return with_derived(latest_versions(norm.where(has_required()))), norm.where(~has_required())


def clean_buckets(rows: int) -> int:
    """Buckets of a clean table that begins with an export of so many rows."""
    return -(-rows // ROWS_PER_BUCKET) or 1


VERSION_PREFIX = "v_"


def publish(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet", partitions: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest version of the table at ``target``; returns the version path.

    With ``partitions``, each value of these columns gets a folder, to be read alone.

    The version is written to a staging folder inside ``target`` and renamed to
    ``v_<time>_<id>`` once complete, so readers never see a partial version.
    """
    stamp = f"{VERSION_PREFIX}{time.time_ns():020d}_{uuid.uuid4().hex}"
    root = target.rstrip("/")
    staging = f"{root}/_staging_{stamp}"
    writer = (df.hint("rebalance", *partitions).write.partitionBy(*partitions) if partitions else df.write)
    writer = writer.mode("errorifexists").format(fmt)
    if fmt == "csv":
        # values are written as they are (no trimming); text with commas is quoted
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.save(staging)
    fs, _ = filesystem(spark, root)
    jvm = spark.sparkContext._jvm
    final = f"{root}/{stamp}"
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(final)):
        raise OSError(f"could not publish {final}")
    return final


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest complete version of the table at ``target`` (None when there is none)."""
    fs, path = filesystem(spark, target)
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith(VERSION_PREFIX))
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of a table written by ``publish`` (``fmt`` as written)."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published version under {target}")
    if fmt == "csv":
        return spark.read.option("header", True).csv(version)
    return spark.read.parquet(version)


def ingest_snapshot(spark: SparkSession, export_dir: str, target: str,
                    quarantine: str | None = None) -> IngestCounts:
    """Load the export of ``export_dir`` into the clean table at ``target``.

    The export is read with its declared schema; rows missing a required field
    go to ``quarantine`` (when given); the clean table is partitioned by year
    and month and replaces the table's earlier state in one rename.
    """
    export = read_table(spark, export_dir, "observations")
    read_n = export.count()
    clean, bad = clean_export(export)
    write_records(spark, clean, target, clean_buckets(read_n))
    if quarantine:
        publish(spark, bad, quarantine)
    dropped = read_published(spark, quarantine).count() if quarantine else bad.count()
    return IngestCounts(read=read_n, dropped=dropped, kept=read_records(spark, target).count())


# ---------------------------------------------------------------- quality report

QUALITY_ISSUES = ["exact_repeat", "revised", "blank_county", "null_county", "null_time", "x_count",
                  "untrimmed_breeding", "unknown_observer"]


def quality_report(export: DataFrame, observers: DataFrame, fail_on_missing: bool = False) -> DataFrame:
    """Rows of the export per data problem; always one row per issue.

    With ``fail_on_missing`` the run stops when a required field is null.
    """
    if fail_on_missing:
        missing = export.where(~has_required()).limit(1).count()
        if missing:
            raise ValueError("observation export has rows without a required field")
    # rows equal in (record id, edit time) are copies, so both counts come from
    # the two narrow key columns: per version its rows, per record its newest edit
    versions = export.groupBy(GUID, EDITED).agg(F.count("*").alias("_c"))
    newest = versions.groupBy(GUID).agg(F.max(EDITED).alias("_latest"))
    keyed = versions.join(newest, GUID)
    copies = keyed.agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("exact_repeat"),
        F.coalesce(F.sum(F.when(F.col(EDITED) < F.col("_latest"), F.col("_c"))), F.lit(0)).alias("revised"))
    # an observer's rows are counted before they meet the accounts, so a very busy one is a single row there
    row_flags = {
        "blank_county": stripped("county") == "",
        "null_county": F.col("county").isNull(),
        "null_time": F.coalesce(F.col("time_observations_started"), F.lit("")) == "",
        "x_count": F.col("observation_count") == "X",
        "untrimmed_breeding": F.col("breeding_code") != stripped("breeding_code")}
    per_observer = export.groupBy("observer_id").agg(
        F.count("*").alias("_n"), *[F.count_if(flag).alias(name) for name, flag in row_flags.items()])
    known = observers.select("observer_id").distinct().withColumn("_known", F.lit(1))
    flags = per_observer.join(known, "observer_id", "left").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_flags],
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("unknown_observer"))
    one = copies.withColumn("_k", F.lit(0)).join(flags.withColumn("_k", F.lit(0)), "_k")
    stack = ", ".join(f"'{i}', cast({i} as bigint)" for i in QUALITY_ISSUES)
    return one.select(F.expr(f"stack({len(QUALITY_ISSUES)}, {stack}) as (issue, rows)"))


# ---------------------------------------------------------------- merge

MERGE_COLUMNS = [GUID, EDITED, SEI, "observation_count"]


def merge_versions(current: DataFrame, newer: DataFrame, columns=None, earlier: str | None = None) -> DataFrame:
    """Latest version per record over both inputs; records only in one input kept.

    Latest-edit-wins with copies collapsed is commutative, associative and
    idempotent, so any order of merges and any repeat give the same table.
    Ties in edit time keep the largest value tuple, for the same reason.

    ``earlier`` names a column to add: the edit time that the record had in ``current``.
    """
    cols = list(columns) if columns else [c for c in current.columns if c in newer.columns]
    values = [c for c in cols if c not in (GUID, EDITED)]
    had = {earlier: F.when(F.col(GUID).isNotNull(), F.col(EDITED))} if earlier else {}
    both = current.select(GUID, EDITED, *values).withColumns(had).unionByName(
        newer.select(GUID, EDITED, *values).withColumns({c: F.lit(None).cast("timestamp") for c in had}))
    single, repeated = single_and_repeated(both)
    latest = repeated.groupBy(GUID).agg(F.max(F.struct(EDITED, *values)).alias("_v"), *[F.max(c).alias(c) for c in had])
    return single.unionByName(latest.select(GUID, *[F.col(f"_v.{c}").alias(c) for c in [EDITED, *values]], *had))


def merge_counts(earlier: str) -> dict[str, Column]:
    """Counts over merged rows: records new to the table, and records whose version changed.

    ``earlier`` names the column with the edit time that a record had before (see ``merge_versions``).
    """
    return {"inserted": F.count_if(F.col(earlier).isNull()), "updated": F.count_if(F.col(EDITED) > F.col(earlier))}


def touched_buckets(newer: DataFrame, buckets: int) -> set[int]:
    """The buckets that ``newer`` has records in."""
    if buckets == 1:
        return set() if newer.isEmpty() else {0}
    return {r[0] for r in newer.select(bucket_of(buckets)).distinct().collect()}


def merge_into(spark: SparkSession, table_path: str, newer: DataFrame, columns=None,
               buckets: int = RECORD_BUCKETS) -> dict:
    """Upsert ``newer`` into the record table at ``table_path``; returns the records inserted and updated.

    Only the buckets that ``newer`` has records in are read and written again. A
    stop midway leaves the table as it was, and a rerun merges to the same
    result. A table that doesn't exist yet gets ``buckets`` buckets.
    """
    before = snapshot(spark, table_path)
    current, kept = newer.limit(0), {}
    if before:
        buckets = before.buckets
        touched = touched_buckets(newer, buckets)
        current = read_records(spark, table_path, touched)
        kept = {b: v for b, v in before.versions.items() if int(b) not in touched}
    merged = merge_versions(current, newer, columns, "_earlier")
    return write_records(spark, merged, table_path, buckets, kept, merge_counts("_earlier"), ["_earlier"])


def merge_export(spark: SparkSession, table_path: str, export: DataFrame) -> dict:
    """Clean a newer export as ``ingest_snapshot`` does and upsert it into the clean table, with every column.

    The merge settles the versions within the export along with those in the table.
    """
    rows = with_derived(normalise(export).where(has_required()))
    buckets = RECORD_BUCKETS if snapshot(spark, table_path) else clean_buckets(export.count())
    return merge_into(spark, table_path, rows, buckets=buckets)


__all__ = ["ingest_snapshot", "quality_report", "merge_versions", "merge_into", "merge_export",
           "publish", "current_version", "read_published", "read_records", "clean_export", "IngestCounts"]
