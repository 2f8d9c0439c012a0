"""Removal of long word sequences that a document shares with an earlier one.

Every window of consecutive words is an edge of a De Bruijn graph. Windows that
follow each other in a document under one minimizer (the smallest hash of the
shorter k-mers inside) form a path. Grouping compacts equal paths of all
documents into one row, which settles them whole. Only where paths branch, that
is where documents meet in a minimizer but differ around it, are the single
edges read again at their source coordinates and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm.batches import as_bytes, carried, raw_bytes, slices, stored

WINDOW_WORDS = 50
KMER_WORDS = 20
BYTE_BASE, FIRST_BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd base modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class RollingHash:
    """Hashes of any range of a sequence of numbers, equal for equal ranges."""

    def __init__(self, values: np.ndarray, base: int):
        self.inverse = _powers(pow(base, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in a row, and the number of words before each text."""
    data, at = raw_bytes(column)
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = ~SPACES[data]
    begins, ends = word[:-1].copy(), word[:-1].copy()
    inner = at[(at > 0) & (at < len(data))]
    cut_before = np.zeros(len(data) + 1, bool)
    cut_before[inner] = True
    begins[1:] &= ~word[:-2] | cut_before[1:-1]
    ends &= ~word[1:] | cut_before[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = _mixed(RollingHash(data.astype(np.uint64) + np.uint64(1), BYTE_BASE).of(starts, stops)
                    + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, at)


def _edges(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, RollingHash, RollingHash, np.ndarray]:
    """Word hashes, first word of each text, two rolling hashes, and the start words of all windows."""
    words, first = hashed_words(column)
    whole = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(whole)), whole)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole) + first[:-1][text]
    return words, first, RollingHash(words, FIRST_BASE), RollingHash(_mixed(words), SECOND_BASE), starts


def paths_of(part: pa.RecordBatch, column: pa.Array, window: int, kmer: int) -> pa.RecordBatch:
    """Paths of consecutive windows under one minimizer."""
    words, first, one, two, starts = _edges(column, window)
    least = np.zeros(0, np.uint64)
    if len(starts):
        at = np.arange(len(words) - kmer + 1)
        least, covered, width = _mixed(one.of(at, at + kmer)), 1, window - kmer + 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
    least = least[starts]
    text = np.searchsorted(first, starts, "right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(starts)))
    begin, text = starts[heads], text[heads]
    ends = begin + sizes + window - 1
    columns = [part.column("doc_id").take(pa.array(text)), part.column("text_hash").take(pa.array(text)),
               begin - first[text], sizes, least[heads].view(np.int64), one.of(begin, ends).view(np.int64),
               two.of(begin, ends).view(np.int64)]
    return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                           ["doc_id", "text_hash", "start", "edges", "minimizer", "path", "path_check"])


def edges_of(part: pa.RecordBatch, column: pa.Array, window: int) -> pa.RecordBatch:
    """The single windows of the paths listed for each text."""
    _, first, one, two, _ = _edges(column, window)
    lists = part.column("spans")
    spans, text = np.array(lists.flatten(), np.int64), np.repeat(np.arange(len(lists)), np.array(lists.value_lengths()))
    begin, size = (spans >> 31) + first[text], spans & (1 << 31) - 1
    text = np.repeat(text, size)
    at = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
    columns = [part.column("doc_id").take(pa.array(text)), part.column("text_hash").take(pa.array(text)),
               pa.array(at - first[text]), pa.array(one.of(at, at + window).view(np.int64)),
               pa.array(two.of(at, at + window).view(np.int64))]
    return pa.record_batch(columns, ["doc_id", "text_hash", "start", "edge", "edge_check"])


def _spans(rows: DataFrame) -> DataFrame:
    """All (start, edges) of a document in one list of numbers."""
    return rows.groupBy("doc_id", "text_hash").agg(F.collect_list(
        F.shiftleft(F.col("start"), 31).bitwiseOR(F.col("edges"))).alias("spans"))


def repeated_spans(spark: SparkSession, rows: DataFrame, window: int, kmer: int) -> DataFrame:
    """Windows that start in a document of smaller id too, as ``spans`` of (doc_id, text_hash); rows add text."""
    known = rows.where("doc_id IS NOT NULL").select("doc_id", "text_hash", "text")
    paths = stored(spark, known.mapInArrow(
        lambda batches: (paths_of(part, text, window, kmer) for part, text in slices(batches)),
        "doc_id long, text_hash long, start long, edges long, minimizer long, path long, path_check long"))
    names = ["minimizer", "path", "path_check"]
    ends = [F.min("first_doc").alias("lowest"), F.max("last_doc").alias("highest"), F.count("*").alias("n_paths")]
    compact = paths.groupBy(*names).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    shared = stored(spark, compact.join(compact.groupBy("minimizer").agg(*ends).where("lowest < highest"), "minimizer")
                    .select(*names, "first_doc", (F.col("n_paths") > 1).alias("branches"))
                    .where("branches OR first_doc < highest"))
    met = stored(spark, paths.join(shared, names).where("doc_id > first_doc OR branches").select(
        "doc_id", "text_hash", "start", "edges", (F.col("doc_id") > F.col("first_doc")).alias("repeated")))
    opened = _spans(met.where("NOT repeated"))
    edges = stored(spark, known.join(opened, ["doc_id", "text_hash"]).mapInArrow(
        lambda batches: (edges_of(part, text, window) for part, text in slices(batches)),
        "doc_id long, text_hash long, start long, edge long, edge_check long"))
    # stored, so that the join below can split an edge that very many documents hold
    firsts = stored(spark, edges.groupBy("edge", "edge_check").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc"))
    single = edges.join(firsts, ["edge", "edge_check"]).where("doc_id > first_doc").select(
        "doc_id", "text_hash", "start", F.lit(1).cast("long").alias("edges"))
    return _spans(met.where("repeated").drop("repeated").unionByName(single))


def without_repeated_spans(spark: SparkSession, docs: DataFrame, window: int = WINDOW_WORDS,
                           kmer: int = KMER_WORDS) -> DataFrame:
    """Documents without the words of repeated windows: doc_id, text, n_words, n_removed, other.

    A word goes if a window of ``window`` words that covers it also starts in a
    document of smaller id; windows are judged on the input. The kept words are
    joined by one space. Null texts have no words. Rows without doc_id lose
    nothing and make no other row lose a word; rows of one doc_id don't repeat
    each other. ``other`` holds the remaining columns of ``docs``.
    """
    rows = carried(docs).withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(spark, rows, window, kmer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, column in slices(batches):
            texts, before, gone = [], [], []
            for text, found in zip(as_bytes(column), part.column("spans")):
                words = text.split()
                removed = np.zeros(len(words), bool)
                if found.is_valid:
                    found = np.array(found.values, np.int64)
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found >> 31, 1)
                    np.add.at(change, (found >> 31) + (found & (1 << 31) - 1) + window - 1, -1)
                    removed = np.cumsum(change[:-1]) > 0
                texts.append(b" ".join(compress(words, (~removed).tolist()) if removed.any() else words))
                before.append(len(words))
                gone.append(int(removed.sum()))
            yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                                   pa.array(before, pa.int64()), pa.array(gone, pa.int64()), part.column("other")],
                                  ["doc_id", "text", "n_words", "n_removed", "other"])

    kind = rows.schema["other"].dataType.simpleString()
    return rows.join(spans, ["doc_id", "text_hash"], "left").mapInArrow(
        run, f"doc_id long, text string, n_words long, n_removed long, other {kind}")
