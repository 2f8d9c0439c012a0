"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint is 64 bits: the majority, bit by bit, of the hashes of a
document's word shingles. Fingerprints that differ in at most d bits share at
least 8 - d of their 8 positional bytes. The inverted index therefore lists
every fingerprint under each choice of that many positions with their bytes;
two fingerprints that meet in a list have reached the guaranteed number of
matches, and only those are compared. Equal fingerprints are one entry, and a
list hands on the links that connect its members, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm.batches import number_of, stored
from eventstats.llm.graph import components

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
LIST_BLOCK = 20_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, signed; a text without words has fingerprint zero."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of every text as a signed long; a null text counts as empty."""
    return number_of(text.cast("string"), lambda texts: [fingerprint(t, words) for t in texts])


def join_list(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members of one list that are within reach of each other, directly or by others.

    Each member reached is compared with those not reached yet, so members
    around a common centre take one comparison each.
    """
    rest = np.arange(len(prints))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            for other in rest[near].tolist():
                yield at, other
                reached.append(other)
            rest = rest[~near]


def short_list_links(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within many short lists at once; ``lists`` numbers the list of each row, in order."""
    at = np.arange(len(lists))
    step = 1
    while len(at := at[at + step < len(lists)]) and len(at := at[lists[at] == lists[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        yield near, near + step
        step += 1


def link_lists(batches: Iterator[pa.RecordBatch], max_bits: int, short: int = 32) -> Iterator[pa.RecordBatch]:
    """Links of every list; rows come sorted by list, and a list may run on into the next batch."""
    left = None
    for batch in _with_end(batches):
        if batch is None:
            table = left
        else:
            columns = [np.array(batch.column(c), np.int64) for c in ("place", "shared", "part", "fingerprint", "doc_id")]
            table = np.stack(columns) if left is None else np.concatenate([left, np.stack(columns)], axis=1)
        if table is None or not table.shape[1]:
            continue
        new = np.any(table[:3, 1:] != table[:3, :-1], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        cut = table.shape[1] if batch is None else int(starts[-1])
        left, table, starts = table[:, cut:], table[:, :cut], starts[starts < cut]
        sizes = np.diff(np.append(starts, cut))
        prints, ids = table[3].view(np.uint64), table[4]
        found = []
        few = np.repeat((sizes > 1) & (sizes <= short), sizes)
        number = np.repeat(np.arange(len(sizes)), sizes)
        for a, b in short_list_links(number[few], prints[few], max_bits):
            found.append((ids[few][a], ids[few][b], table[3][few][a], table[3][few][b]))
        for start, size in zip(starts[sizes > short].tolist(), sizes[sizes > short].tolist()):
            own, own_prints = ids[start:start + size], table[3][start:start + size]
            pairs = np.array(list(join_list(prints[start:start + size], max_bits)), np.int64).reshape(-1, 2)
            found.append((own[pairs[:, 0]], own[pairs[:, 1]], own_prints[pairs[:, 0]], own_prints[pairs[:, 1]]))
        if found:
            pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found)]), axis=1)
            yield pa.record_batch([pa.array(x) for x in pairs], ["a", "b", "a_print", "b_print"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(classes: DataFrame, max_bits: int, block: int = LIST_BLOCK) -> DataFrame:
    """Links that connect fingerprints within ``max_bits``: doc_ids a and b, fingerprints a_print and b_print.

    ``classes`` has every fingerprint once, with a doc_id that other texts may share.

    A list of more than ``block`` entries is split into blocks, and every pair
    of blocks is compared in a task of its own.
    """
    masks = [sum(255 << 8 * i for i in chosen) for chosen in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = classes.select("doc_id", "fingerprint", F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("place", "shared"))
    # lists are counted in buckets, of which there are few; a bucket that is too full has all its lists split
    buckets = max(1, 16 * len(masks) * classes.count() // block)
    index = index.withColumn("bucket", F.pmod(F.xxhash64("place", "shared"), F.lit(buckets)))
    full = stored(classes.sparkSession, index.groupBy("bucket").count().where(F.col("count") > block).select(
        "bucket", F.ceil(F.col("count") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                       lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = index.join(full, "bucket", "left").select(
        "place", "shared", "fingerprint", "doc_id",
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pair)).alias("part"))
    ordered = dealt.repartition("place", "shared", "part").sortWithinPartitions("place", "shared", "part")
    return ordered.mapInArrow(lambda b: link_lists(b, max_bits), "a long, b long, a_print long, b_print long")


def later_classes(spark: SparkSession, classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of the ``classes`` that links lead from to an earlier one.

    A class is known by doc_id and fingerprint, so different texts under one doc_id stay apart.
    """
    links = near_links(classes, max_bits).select(*[
        F.struct(F.col(x).alias("doc_id"), F.col(f"{x}_print").alias("fingerprint")).alias(x) for x in ("a", "b")])
    return components(spark, links).select("node.*", F.col("component.doc_id").alias("component_id"))


def first_rows(spark: SparkSession, rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The ``place`` of one row of every group of near duplicates: of its smallest doc_id, the smallest place.

    ``rows`` has doc_id, fingerprint and place, a number of its own for every row; rows without doc_id are left out.
    """
    first = F.min(F.struct("doc_id", "place")).alias("first")
    classes = stored(spark, rows.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(first).select(
        "fingerprint", "first.*"))
    later = later_classes(spark, classes.select("fingerprint", "doc_id"), max_bits)
    return classes.join(later, ["doc_id", "fingerprint"], "left_anti").select("place")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row of ``docs``: doc_id, fingerprint, component_id.

    Two rows are linked when their fingerprints differ in at most ``max_bits``
    (0 to 7) bits; component_id is the smallest doc_id reachable. Null and empty
    texts share fingerprint zero. Rows without doc_id keep their row, link
    nothing by themselves and take their fingerprint's component. Other columns
    of ``docs`` are ignored; an empty table gives no rows.
    """
    prints = stored(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                       fingerprint_of(F.col("text"), words).alias("fingerprint")))
    classes = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL"))
    placed = classes.join(later_classes(spark, classes, max_bits), ["doc_id", "fingerprint"], "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
    return prints.join(placed, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
