"""Packing of tokenised documents into fixed-length sequences along a space-filling curve.

Each document's token ids are hashed into a count vector, which a fixed random
projection takes to a few dimensions. The Hilbert key of that point orders the
documents, so that neighbours in an ordering are alike. Spark deals the
documents to partitions by ranges of the key; each partition sorts its own and
fills sequence after sequence, cutting documents where a sequence is full. Only
the last sequence of a partition is left short, and a partition gets at least
``SEQUENCES_PER_PARTITION`` of them, so under two in a hundred tokens are padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventstats.llm.batches import as_bytes, slices
from eventstats.llm.tokens import END_OF_TEXT, WordEncoder

SEQUENCE_TOKENS = 4096
BUCKETS, DIMENSIONS, BITS = 1024, 4, 8
SAMPLES_PER_PARTITION = 100
SEQUENCES_PER_PARTITION = 64
TOKENS_SCHEMA = "doc_id long, curve long, range int, ids binary"
PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "ids binary")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (rows), ``bits`` bits per dimension."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def curve_positions(ids: list[bytes], ties: np.ndarray) -> np.ndarray:
    """Hilbert key of each document above 31 bits that spread documents with one key."""
    counts = np.zeros((len(ids), BUCKETS), np.float32)
    for row, raw in zip(counts, ids):
        row += np.bincount(np.frombuffer(raw, "<u2") % BUCKETS, minlength=BUCKETS)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    projection = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    cells = (np.tanh(counts @ projection * 0.8) + 1) / 2 * (1 << BITS)
    keys = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)
    mixed = (ties.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return keys << 31 | mixed.astype(np.int64)


def tokenised(docs: DataFrame, tokenizer: str, bounds: list[int]) -> DataFrame:
    """Token ids (16-bit, with the end mark), curve position and range of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        end = np.array([END_OF_TEXT], "<u2").tobytes()
        for part, text in slices(batches):
            ids = [x + end for x in encoder.encode(as_bytes(text))]
            ties = np.array(part.column("tie"), np.int64)
            curve = curve_positions(ids, ties)
            ranges = np.searchsorted(np.array(bounds, np.int64), curve, "right").astype(np.int32)
            yield pa.record_batch([part.column("doc_id"), pa.array(curve), pa.array(ranges),
                                   pa.array(ids, pa.binary())], ["doc_id", "curve", "range", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("doc_id").alias("tie"))
    return rows.mapInArrow(run, TOKENS_SCHEMA)


def range_bounds(docs: DataFrame, tokenizer: str, partitions: int, size: int) -> list[int]:
    """Curve positions with about as many tokens between each two, from a sample whose size follows the partitions.

    They give at most ``partitions`` ranges, and fewer where the tokens would
    not fill SEQUENCES_PER_PARTITION sequences of ``size`` tokens in each.
    """
    share = min(1.0, SAMPLES_PER_PARTITION * partitions / max(1, docs.count()))
    sample = docs.sample(share, seed=11) if share < 1 else docs
    seen = sorted(tokenised(sample, tokenizer, []).select("curve", F.length("ids") / 2).collect())
    if not seen:
        return []
    curve, tokens = np.array([c for c, _ in seen], np.int64), np.array([n for _, n in seen])
    ranges = int(np.clip(tokens.sum() / share // (size * SEQUENCES_PER_PARTITION), 1, partitions))
    return curve[np.searchsorted(np.cumsum(tokens), tokens.sum() * np.arange(1, ranges) / ranges)].tolist()


def fill_sequences(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut the documents of one partition, in order, into pieces that fill its sequences."""
    sequence, offset = TaskContext.get().partitionId() << 40, 0
    for part, column in slices(batches, "ids"):
        rows = []
        for doc_id, raw in zip(part.column("doc_id").to_pylist(), as_bytes(column)):
            ids, start = np.frombuffer(raw, "<u2").astype("<u4"), 0
            while start < len(ids):
                length = min(len(ids) - start, size - offset)
                rows.append((doc_id, start, length, len(ids), sequence, offset, ids[start:start + length].tobytes()))
                start, offset = start + length, offset + length
                if offset == size:
                    sequence, offset = sequence + 1, 0
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [x.split()[0] for x in PIECES_SCHEMA.split(", ")]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   copies_apart: bool = False) -> DataFrame:
    """Pieces of documents that fill sequences of ``size`` tokens, neighbours on the curve together.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text holds only the end mark. Every row is packed, also rows that repeat a
    doc_id or have none. ``ids`` are 32-bit little-endian token ids; a
    sequence's pieces follow each other from offset 0 without gaps. With
    ``copies_apart``, rows that repeat a document come after all first copies of
    their range, not next to their own.
    """
    bounds = range_bounds(docs, tokenizer, int(spark.conf.get("spark.sql.shuffle.partitions")), size)
    dealt = tokenised(docs, tokenizer, bounds).repartitionById(len(bounds) + 1, F.col("range"))
    order = ["curve", "doc_id"]
    if copies_apart:
        # equal rows lie in one range already, so numbering them moves nothing
        copy = F.row_number().over(Window.partitionBy("range", *order).orderBy(F.lit(0)))
        dealt, order = dealt.withColumn("copy", copy), ["copy", *order]
    return dealt.sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(lambda b: fill_sequences(b, size), PIECES_SCHEMA)
