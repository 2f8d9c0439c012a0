"""Clean observation rows: exact repeats once, and only the latest edit of a record.

An export holds exact copies of some rows and older versions of edited records
(same ``global_unique_identifier``, earlier ``last_edited_date``). Rows equal in
(identifier, edit time) are copies, so the latest version is the row with the
greatest edit time.

Two plans:

* ``latest_versions`` finds the ids with several rows in a narrow pass and
  aggregates the rows of these only. Most records have a single row, which is
  never shuffled or sorted, so a large export needs little disk.
* ``latest_versions_where`` is for reports that only need rows matching a
  predicate (an event's dates), pushed to the Parquet scan. Matching rows alone
  with their id go on from there as they are; the others are tested against
  their record's newest edit time. A table made once by the ingest job is already
  clean; reports reading it skip this step (see ``sources.tables.Tables``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import EDITED, GUID

MARK_WORDS = 1 << 21  # of 64 marks each


def _value_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    cols = list(columns) if columns is not None else df.columns
    return [c for c in cols if c not in (GUID, EDITED)]


def single_and_repeated(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that are alone with their record id, all other rows).

    Ids with several rows leave a mark at a place that follows from their hash. An
    id that shares its place with one of them counts as repeated too, so however
    many ids are repeated, the broadcast marks stay small and no repeated id is missed.
    """
    word = F.pmod(F.shiftright("_hash", 6), F.lit(MARK_WORDS)).alias("_word")
    mark = F.expr("shiftleft(1L, cast(_hash & 63 AS int))")
    several = rows.select(F.xxhash64(GUID).alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    marks = several.groupBy(word).agg(F.bit_or(mark).alias("_marks"))
    placed = rows.withColumn("_hash", F.xxhash64(GUID)).withColumn("_word", word)
    # at most MARK_WORDS rows of two numbers
    marked = placed.join(F.broadcast(marks), "_word", "left").withColumn(
        "_repeated", F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False)) | F.col(EDITED).isNull())
    return tuple(marked.where(kind).select(*rows.columns) for kind in ("NOT _repeated", "_repeated"))


def latest_versions(obs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record id: the version with the greatest edit time."""
    values = _value_columns(obs, columns)
    single, repeated = single_and_repeated(obs.select(GUID, EDITED, *values))
    latest = repeated.groupBy(GUID).agg(
        F.max_by(F.struct(F.col(EDITED), *[F.col(c) for c in values]), F.col(EDITED)).alias("_v"))
    return single.unionByName(latest.select(GUID, *[F.col(f"_v.{c}").alias(c) for c in [EDITED, *values]]))


def versions_then_and_now(obs: DataFrame, predicate: Column, columns: Sequence[str], moment: Column) -> DataFrame:
    """Matching rows that are their record's latest version now, or were at ``moment``.

    The flags ``is_now`` and ``was_then`` tell which; both are settled in the same
    narrow pass over the export as in ``latest_versions_where``.
    """
    candidates = obs.where(predicate).select(GUID, EDITED, *_value_columns(obs, columns))
    newest = (obs.select(GUID, EDITED)
              .join(candidates.select(GUID).distinct(), GUID, "left_semi")
              .groupBy(GUID).agg(F.max(EDITED).alias("_now"),
                                 F.max(F.when(F.col(EDITED) <= moment, F.col(EDITED))).alias("_then")))
    flagged = (candidates.join(newest, GUID)
               .withColumn("is_now", F.col(EDITED) == F.col("_now"))
               .withColumn("was_then", F.coalesce(F.col(EDITED) == F.col("_then"), F.lit(False)))
               .drop("_now", "_then"))
    return flagged.where("is_now or was_then").distinct()


def latest_versions_where(obs: DataFrame, predicate: Column,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Latest versions of the records whose latest version satisfies ``predicate``.

    Equal to ``latest_versions(obs).where(predicate)`` for any data: a matching
    older version is dropped when a later version of the record exists anywhere
    in the export, matching or not.

    A matching row that is alone with its record id is the latest version, so it
    goes on from the scan as it is. Only the other ids need their newest edit time.
    """
    values = _value_columns(obs, columns)
    single, repeated = single_and_repeated(obs.where(F.col(GUID).isNotNull()))
    newest = repeated.groupBy(GUID).agg(F.max(EDITED).alias(EDITED))
    alone, candidates = (rows.where(predicate).select(GUID, EDITED, *values) for rows in (single, repeated))
    # rows equal in (id, edit time) are copies, so after the semi join the
    # copies are whole-row duplicates: a hash distinct, no sort of wide rows
    return alone.unionByName(candidates.join(newest, [GUID, EDITED], "left_semi").distinct())
