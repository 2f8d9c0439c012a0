"""Removal of lines that several documents share, by probing a sharded minimal perfect hash.

Lines are compared by key: stripped, ASCII letters in lower case, hashed to 128
bits. Keys found in at least two documents are dealt to shards of bounded size.
Each shard holds a minimal perfect hash, which gives every key a slot, and under
the slots compact arrays of fingerprints, document counts and first documents.
The documents' keys pass by their shard and probe it; no line is joined with
another. A shard that many documents probe is copied to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm.batches import as_bytes, carried, slices, stored

MIN_CHARS = 10
SHARD_KEYS = 250_000
PROBES_PER_COPY = 200_000
BITS_PER_KEY = 1.6


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The 16-byte key of a line, or None if it is too short to count as shared text."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, key) of every distinct key of each document that has an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in slices(batches):
            found = [{line_key(x, min_chars) for x in t.split(b"\n")} - {None} for t in as_bytes(text)]
            ids = np.repeat(np.array(part.column("doc_id"), np.int64), [len(x) for x in found])
            yield pa.record_batch([pa.array(ids), pa.array([k for x in found for k in x], pa.binary())], ["doc_id", "key"])

    return carried(docs).where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "doc_id long, key binary")


class SlotIndex:
    """A minimal perfect hash of 128-bit keys: levels of bits, each set where one key alone falls."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _places(halves: np.ndarray, level: int, size: int) -> np.ndarray:
        x = halves[:, 0] * np.uint64(2 * level + 0x9E3779B97F4A7C15) + halves[:, 1]
        x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ x >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, halves: np.ndarray) -> "SlotIndex":
        """The index of distinct keys, given as rows of two unsigned 64-bit halves."""
        sizes, bits = [], []
        while len(halves):
            size = -(-int(BITS_PER_KEY * len(halves) + 1) // 64) * 64
            at = cls._places(halves, len(sizes), size)
            hits = np.bincount(at, minlength=size)
            sizes.append(size)
            bits.append(np.packbits(hits == 1, bitorder="little").view("<u8"))
            halves = halves[hits[at] > 1]
        return cls(sizes, np.concatenate(bits) if bits else np.zeros(0, "<u8"))

    def slots(self, halves: np.ndarray) -> np.ndarray:
        """The slot of each key of the index; other keys get some slot or -1."""
        found, rest, start = np.full(len(halves), -1), np.arange(len(halves)), 0
        for level, size in enumerate(self.sizes):
            at = self._places(halves[rest], level, size) + start
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            here = (self.bits[word] >> bit & np.uint64(1)) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[rest[here]] = (self.ranks[word] + np.bitwise_count(below))[here]
            rest, start = rest[~here], start + size
        return found


def _halves(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)


SHARD_SCHEMA = "shard long, sizes array<long>, bits binary, fingerprints binary, n_docs binary, first_docs binary"


def build_shard(keys: pa.Table) -> pa.Table:
    """Index and arrays of one shard's keys."""
    halves = _halves(keys.column("key").combine_chunks())
    index = SlotIndex.of(halves)
    order = np.argsort(index.slots(halves))
    arrays = [halves[order, 1], np.array(keys.column("n_docs"))[order], np.array(keys.column("first_doc"))[order]]
    return pa.table({"shard": keys.column("shard")[:1], "sizes": pa.array([index.sizes], pa.list_(pa.int64())),
                     "bits": [index.bits.tobytes()]} | {n: [a.tobytes()] for n, a in zip(
                         ("fingerprints", "n_docs", "first_docs"), arrays)})


def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that a document shares with one of smaller id; each shard comes before the keys that probe it."""
    index = shard = None
    for batch in batches:
        numbers = np.array(batch.column("shard"), np.int64)
        bounds = np.concatenate([[0], np.flatnonzero(numbers[1:] != numbers[:-1]) + 1, [len(numbers)]])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            part = batch.slice(start, end - start)
            heads = part.filter(part.column("bits").is_valid())
            if heads.num_rows:
                row = heads.slice(0, 1).to_pylist()[0]
                shard, index = row["shard"], SlotIndex(row["sizes"], np.frombuffer(row["bits"], "<u8"))
                prints, firsts = (np.frombuffer(row[c], kind) for c, kind in (("fingerprints", "<u8"), ("first_docs", "<i8")))
            part = part.filter(part.column("key").is_valid())
            if shard != numbers[start] or not part.num_rows:
                continue  # a shard without shared lines has no index
            halves, ids = _halves(part.column("key")), np.array(part.column("doc_id"), np.int64)
            slots = index.slots(halves)
            shared = (slots >= 0) & (prints[slots] == halves[:, 1]) & (firsts[slots] < ids)
            yield part.select(["doc_id", "key"]).filter(pa.array(shared))


def repeated_keys(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key) of every line key that a document of smaller id holds too."""
    keys = stored(spark, line_keys(docs, min_chars))
    shared = stored(spark, keys.groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("n_docs"))
        .where("first_doc < last_doc").select("key", "first_doc", "n_docs"))
    shards = max(1, -(-shared.count() // SHARD_KEYS))
    number = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    arrays = shared.select(number, "*").groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA)
    loads = keys.groupBy(number).count().select("shard", F.ceil(F.col("count") / PROBES_PER_COPY).alias("copies"))
    copies = arrays.join(loads, "shard").select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    probes = keys.select(number, "doc_id", "key").join(F.broadcast(loads), "shard").select(
        "shard", "doc_id", "key", (F.pmod(F.xxhash64("doc_id"), "copies") + 1).alias("copy"))
    return (copies.drop("copies").unionByName(probes, allowMissingColumns=True).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("bits").isNull())
            .select("shard", "sizes", "bits", "fingerprints", "first_docs", "doc_id", "key")
            .mapInArrow(probe, "doc_id long, key binary"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the lines that a document of smaller id holds: doc_id, text, n_lines, n_dropped, other.

    Lines are split at newlines; keys under ``min_chars`` code points always
    stay. A null or empty text is one empty line. Rows without doc_id stay as
    they are and make no other row drop a line; rows of one doc_id count as one
    document. ``other`` holds the remaining columns of ``docs``.
    """
    drops = repeated_keys(spark, docs, min_chars).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, column in slices(batches):
            texts, before, after = [], [], []
            for text, keys in zip(as_bytes(column), part.column("keys").to_pylist()):
                lines, keys = text.split(b"\n"), set(keys or ())
                kept = [x for x in lines if line_key(x, min_chars) not in keys] if keys else lines
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                after.append(len(lines) - len(kept))
            text = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.record_batch([part.column("doc_id"), text, pa.array(before, pa.int64()), pa.array(after, pa.int64()),
                                   part.column("other")], ["doc_id", "text", "n_lines", "n_dropped", "other"])

    rows = carried(docs)
    kind = rows.schema["other"].dataType.simpleString()
    return rows.join(drops, "doc_id", "left").mapInArrow(
        run, f"doc_id long, text string, n_lines long, n_dropped long, other {kind}")
