"""Structured Streaming jobs: keep the record table current, and a live event tally.

Both jobs read observation files as they land in a folder and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off
and replays no batch twice into its output.

* ``stream_merge`` upserts each micro-batch into the record table with
  latest-edit-wins. The merge is idempotent and order-free, so a batch replayed
  after a failure changes nothing, and late or out-of-order edits still win.
* ``live_tally`` keeps the distinct (state, checklist, observer) triples of the
  event window in the stream's own state (``dropDuplicates``), appended
  exactly once to a Parquet sink; the tally is a grouped count over that sink.
  The state is bounded by the checklists of one event, not by the export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SEI
from ..operators.schedule import date_in_windows
from ..session import filesystem
from ..sources.ingest import MERGE_COLUMNS, merge_into
from ..sources.tables import OBSERVATIONS


def observation_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The observation files at ``path``, a folder or a single file, as a stream with the export's schema."""
    reader = spark.readStream.schema(OBSERVATIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, place = filesystem(spark, path)
    if fs.exists(place) and fs.getFileStatus(place).isFile():  # a stream watches folders
        reader, path = reader.option("pathGlobFilter", place.getName()), place.getParent().toString()
    return reader.parquet(path)


def stream_merge(stream: DataFrame, table_path: str, checkpoint: str, columns=MERGE_COLUMNS,
                 available_now: bool = True):
    """Upsert every micro-batch of ``stream`` into the table at ``table_path``."""
    spark = stream.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, table_path, batch.select(*columns), columns)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def tally_pairs(stream: DataFrame, windows: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct (state_code, checklist, observer) of window rows; a checklist keeps its observer."""
    return (stream.where(date_in_windows(list(windows)) & F.col("state_code").isNotNull())
            .select("state_code", SEI, "observer_id").dropDuplicates(["state_code", SEI, "observer_id"]))


def live_tally(stream: DataFrame, windows, sink: str, checkpoint: str, available_now: bool = True):
    """Start the tally stream: window triples appended once each to ``sink``."""
    writer = (tally_pairs(stream, windows).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def tally_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """(state_code, lists_all, participants) over everything the tally stream has written."""
    triples = spark.read.parquet(sink)
    return triples.groupBy("state_code").agg(
        F.count_distinct(SEI).cast("bigint").alias("lists_all"),
        F.count_distinct("observer_id").cast("bigint").alias("participants"))


__all__ = ["observation_stream", "stream_merge", "live_tally", "tally_from_sink", "tally_pairs"]
