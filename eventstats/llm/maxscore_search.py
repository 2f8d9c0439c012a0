"""Exact top-k search by inner product, pruned with score bounds (MaxScore).

Vectors are dealt to shards. In a shard each component is a term: its column
lists what every vector holds there, and the column's extremes bound what the
term can add to a query's score. Terms whose bounds together can't reach the
k-th best score so far are non-essential: a query first sums its essential
terms, then probes the others only for vectors that can still compete. The
shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventstats.llm.batches import stored

SHARD_VECTORS = 8_192
FIRST_VECTORS = 256
PROBED_TERMS = 8
EXACT = 2**52  # floats hold whole numbers up to twice this size, so a rounded bound is safe
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, terms): floor(scale * x) of each component; vectors with a null or non-finite one are left out."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & x.isNotNull() & whole).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("terms"))


class Shard:
    """The vectors of one shard, a column for each term, with the bounds of the terms.

    Columns are floats where these hold every term exactly, since numpy multiplies floats much faster than integers.
    """

    def __init__(self, ids: np.ndarray, terms: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.high, self.low = terms.max(axis=0), terms.min(axis=0)
        self.size = np.abs(np.stack([self.high, self.low]).astype(float)).max(axis=0)
        self.columns = np.empty(terms.T.shape, float if self.size.max(initial=0) < EXACT else np.int64)
        for column, term in zip(self.columns, terms.T):
            column[:] = term[order]
        self.vectors_of_an_id = int(np.unique(ids, return_counts=True)[1].max())

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids other than the query's own, each with its best vector's score, ties to the smaller id."""
        rows = (k - 1) * self.vectors_of_an_id + 1  # so many vectors have k ids among them
        width = min(len(query), len(self.columns))  # a component that one side lacks adds nothing
        query, columns = query[:width], self.columns[:width]
        ends = np.stack([query * self.high[:width], query * self.low[:width]])
        high, low = ends.max(axis=0), ends.min(axis=0)
        if np.abs(query.astype(float)) @ self.size[:width] >= EXACT:
            columns = columns.astype(np.int64)  # a float could round the score
        query = query.astype(columns.dtype)
        others = self.ids != query_id
        first = np.flatnonzero(others)[:FIRST_VECTORS]
        least = np.sort(query @ columns[:, first])[-rows] if len(first) >= rows else None
        order = np.argsort(high - low, kind="stable")
        reach = low.sum() + np.cumsum((high - low)[order])
        split = 0 if least is None else int(np.searchsorted(reach, least, "left"))
        essential, rest = order[split:], order[:split][::-1]
        scores = query[essential] @ columns[essential]
        alive, bound = np.flatnonzero(others), high[rest].sum()
        for at in range(0, len(rest), PROBED_TERMS):
            alive = alive[scores[alive] + bound >= least]
            probed = rest[at:at + PROBED_TERMS]
            if len(alive) > len(scores) // 4:  # whole columns are quicker than picking many vectors
                scores += query[probed] @ columns[probed]
            else:
                scores[alive] += query[probed] @ columns[np.ix_(probed, alive)]
            bound -= high[probed].sum()
        top = alive[np.lexsort([self.ids[alive], -scores[alive]])[:rows]]
        top = top[np.sort(np.unique(self.ids[top], return_index=True)[1])[:k]]
        return self.ids[top], scores[top].astype(np.int64)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of one width, padded with zeros."""
    sizes = np.array(lists.value_lengths(), np.int64)
    rows = np.zeros((len(lists), max(width, int(sizes.max(initial=0)))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.array(lists.flatten(), np.int64)
    return rows


def search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each shard for every query; a shard's vectors come before the queries."""
    number, parts, shard = None, [], None
    for batch in batches:
        marks = np.array(batch.column("shard"), np.int64) * 2 + np.array(batch.column("asks"), np.int64)
        bounds = np.concatenate([[0], np.flatnonzero(marks[1:] != marks[:-1]) + 1, [len(marks)]])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            part = batch.slice(start, end - start)
            ids, mark = np.array(part.column("vec_id"), np.int64), int(marks[start])
            if mark % 2 == 0:
                if number != mark // 2:
                    number, parts, shard = mark // 2, [], None
                parts.append((ids, part.column("terms")))
                continue
            if number != mark // 2:
                continue  # no vectors fell to this shard
            if shard is None:
                terms = pa.concat_arrays([t for _, t in parts])
                shard, parts = Shard(np.concatenate([i for i, _ in parts]), _matrix(terms, 1)), []
            found = [(i, *shard.best(i, q, k)) for i, q in zip(ids.tolist(), _matrix(part.column("terms"), 1))]
            yield pa.record_batch([pa.array(np.repeat(ids, [len(x[1]) for x in found])),
                                   pa.array(np.concatenate([x[1] for x in found])),
                                   pa.array(np.concatenate([x[2] for x in found]))], ["query_id", "vec_id", "score"])


def top_matches(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k other ids of highest inner product with every query: query_id, rank, vec_id, score.

    Both tables hold (vec_id, terms) with integer terms. Ties go to the smaller
    vec_id; a query with fewer other ids gets all of them. Vectors of different
    length are compared over the shorter one. Repeated rows count once. Where an
    id has several vectors, in either table, the score of two ids is the highest
    that any of their vectors reach, so a query_id has one list of k different ids.
    """
    vectors, queries = stored(spark, vectors), queries.distinct()
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    held = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "vec_id", "terms")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                           F.lit(1).alias("asks"), "vec_id", "terms")
    found = (held.union(asked).repartition("shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(lambda b: search_shards(b, k), FOUND_SCHEMA))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
