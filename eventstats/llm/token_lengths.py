"""Exact token counts of a corpus for every context limit.

Documents are reduced to a histogram of their encoded lengths. Running sums
over the histogram then tell, for any limit, how many documents fit, how many
tokens remain when longer ones are cut, and which share of documents is at most
that long. The sums run in two levels, over blocks of lengths and within each,
so no task holds the whole histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventstats.llm.batches import as_bytes, slices
from eventstats.llm.tokens import WordEncoder

BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(n_tokens, n_docs) per slice of the input: lengths are tallied before any shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for _, text in slices(batches):
            lengths, docs_each = np.unique([len(x) // 2 for x in encoder.encode(as_bytes(text))], return_counts=True)
            yield pa.record_batch([pa.array(lengths.astype(np.int64)), pa.array(docs_each.astype(np.int64))],
                                  ["n_tokens", "n_docs"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "n_tokens long, n_docs long")


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per encoded length: n_tokens, n_docs. A null text has length 0."""
    return encoded_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps and cuts; the limits are the lengths that occur.

    docs_longer and tokens_kept come from suffix sums: a limit L keeps all tokens
    of documents up to L and L of each longer one. An empty histogram gives no rows.
    The histogram is read twice, so pass a stored one.
    """
    rows = histogram.select((F.col("n_tokens") / BLOCK).cast("long").alias("block"), "n_tokens", "n_docs",
                            (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    everything = Window.partitionBy()
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("block_tokens")).select(
        "block", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"), F.sum("block_tokens").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(blocks, "block").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("tokens_longer"))
    cut = F.col("tokens_longer") - F.col("docs_longer") * F.col("n_tokens")
    return sums.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", "docs_longer",
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"),
        F.col("all_tokens").alias("tokens_total"), (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"))
