"""The tree of shared beginnings of conversations, to see what a cache of common prefixes saves.

Equal conversations collapse into one sequence with a weight and the list of
those that end there. Sequences that begin another one are dropped to find the
leaves. Every turn of the sequences left adds its weight to the node of the
prefix that it completes, so the work grows with the turns, not with pairs.

A node is known by its depth and two 64-bit hashes of its turns, each turn
hashed with its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm.batches import stored
from eventstats.llm.running import in_ranges, running

NODE = ["depth", "a", "b"]
LIST_IDS = 10_000


def ordered_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Turns numbered from 1 in each conversation: conv_id, depth, role, text, task.

    Turns come by ``turn``, a null first; equal ones by role and text. A null role
    or text is empty; rows without conv_id belong to no conversation.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.lit(1).cast("long").alias("depth"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = ["turn", "role", "text"]
    return running(in_ranges(spark, rows, "conv_id", order), "conv_id", order, ["depth"]).drop("turn")


def _prefixes(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The node that each turn completes, the node before it, and the bytes of its text."""
    turns = stored(spark, ordered_turns(spark, conversations).select(
        "conv_id", "task", "depth", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("text", "role", "depth").alias("b")))
    own = turns.withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    nodes = running(own, "conv_id", ["depth"], ["a", "b"], F.bit_xor, Column.bitwiseXOR)
    return stored(spark, nodes.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
                                      F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"), "bytes"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are gathered in lists of at most LIST_IDS, which one task takes up in
    order, so a node where very many conversations end needs little memory.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    lists = ends.groupBy(*NODE, F.floor(F.col("conv_id") / LIST_IDS).alias("list")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    ordered = lists.repartition(*NODE).sortWithinPartitions(*NODE, "list")
    return ordered.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], [*NODE, "ends_sha256"])


def prefix_trie(spark: SparkSession, conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of conversations, from the empty one (depth 0).

    ``conversations`` has conv_id, turn, role and text, ordered as in
    ``ordered_turns``; other columns are ignored. ``members`` may list further
    conv_ids, whose conversations have no turns. Columns:

    * conv_id: the smallest id of the conversations that begin so; parent_conv_id:
      the same for the beginning one turn shorter (null at depth 0)
    * n_convs: how many begin so; n_children, n_leaves: how many go on differently
      by one turn, and to the last turn (1 if none goes on)
    * saved_tokens: bytes of text that come again in the subtree, if each turn is kept once
    * ends_sha256: digest of the ids that end there, see ``end_digests``

    Without conversations there are no rows.
    """
    prefixes = _prefixes(spark, conversations)
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if members is not None:
        turnless = members.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        zero = F.lit(0).cast("long")
        ends = ends.unionByName(turnless.join(ends, "conv_id", "left_anti").withColumns({c: zero for c in NODE}))
    ends = stored(spark, ends)

    # equal conversations as one, known by the smallest id
    sequences = stored(spark, ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")))
    lengths = sequences.select("conv_id", "weight", F.col("depth").alias("length"))
    roots = lengths.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE],
                           *[F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")],
                           F.lit(0).cast("long").alias("bytes"), "weight", "length")
    steps = stored(spark, prefixes.join(lengths, "conv_id").unionByName(roots))
    inner = steps.where("depth < length").select(*NODE).distinct()
    leaves = stored(spark, sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(True).alias("leaf")))
    steps = stored(spark, steps.join(leaves, "conv_id", "left"))

    nodes = stored(spark, steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("branch")))
    saved = _saved(spark, nodes, steps.where("leaf").select("conv_id", *NODE))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"),
                                                F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    whole = (nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(children, NODE, "left")
             .join(saved, NODE, "left").join(end_digests(ends), NODE, "left"))
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def _saved(spark: SparkSession, nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """What the subtree of each node saves.

    Each node's own saving counts on one branch from the root to a leaf, its
    ``branch``. A branch sums up from its leaf, and a node gets the sums of all
    branches through it.
    """
    own = nodes.select(F.col("branch").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    values = branches.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, (-F.col("depth")).alias("above"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    sums = running(in_ranges(spark, values, "conv_id", ["above"]), "conv_id", ["above"], ["saved_tokens"])
    return sums.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))
