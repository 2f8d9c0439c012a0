"""Text columns of Arrow batches as slices of bounded size, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.session import work_path

SLICE_BYTES = 4 << 20


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The rows written as a table in the shared folder and read back: a later stage survives lost executors."""
    path = work_path(spark, "corpus")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def offsets_of(column: pa.Array) -> np.ndarray:
    """Offsets of a variable-length column, relative to its buffer."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(column.buffers()[1], kind, len(column) + 1 + column.offset)
    return raw[column.offset:].astype(np.int64)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of the batches with about ``size`` bytes of text, nulls read as empty; a longer text comes alone."""
    for batch in batches:
        column = batch.column(text)
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"") if column.null_count else column
        ends = offsets_of(column)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at), column.slice(at, to - at)
            at = to


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array, and the offsets of the values in it."""
    at = offsets_of(column)
    data = column.buffers()[2] if len(column) else None
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def as_bytes(column: pa.Array) -> list[bytes]:
    """Each value's UTF-8 bytes."""
    data, at = raw_bytes(column)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def number_of(text: Column, numbers: Callable[[list[bytes]], list[int]]) -> Column:
    """A whole number for every text, worked out from slices of texts; a null text counts as empty."""

    def run(column: pa.Array) -> pa.Array:
        batch = pa.record_batch([column], ["text"])
        return pa.array([n for _, part in slices([batch]) for n in numbers(as_bytes(part))], pa.int64())

    return F.arrow_udf(run, "long")(text)


def carried(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, other): the rest of its columns, whatever their names, travel in ``other``."""
    rest = [c for c in docs.columns if c != "text"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.struct(*[docs[c] for c in rest]).alias("other"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text that ``rows`` now has and n_chars, if any, to match."""
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[own.get(c, F.col("other")[c]).alias(c) for c in docs.columns])
