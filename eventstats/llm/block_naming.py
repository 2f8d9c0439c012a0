"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks. Sorting the blocks gives equal blocks one
integer name; adjacent names are then paired and named again until every
document is down to one name. Two documents of the same number of rounds have
the same name only if their texts are equal: names come from comparing content,
never from a hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm.batches import stored

BLOCK_CHARS = 4096
ROW = "struct<doc_id: long, text_hash: long>"
NAMED_SCHEMA = f"row {ROW}, at int, name long, edge binary"


def _edges(runs: list[tuple[int, bytes]], like: pa.RecordBatch) -> pa.RecordBatch:
    """Names with their content, in place of rows."""
    names, contents = zip(*runs)
    return pa.record_batch([pa.nulls(len(runs), like.schema.field("row").type), pa.nulls(len(runs), pa.int32()),
                            pa.array(names, pa.int64()), pa.array(contents, pa.binary())], ["row", "at", "name", "edge"])


def name_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of one sorted partition.

    Equal blocks can lie in two partitions only under the first or the last hash
    of a partition; the names given there are also returned with their content.
    """
    name = (TaskContext.get().partitionId() << 40) - 1
    first = last = block = None
    runs: list[tuple[int, bytes]] = []
    for batch in batches:
        names = []
        for mark, content in zip(batch.column("mark").to_pylist(), batch.column("block").to_pylist()):
            if content != block or mark != last:
                name += 1
                if mark != last:
                    if last is not None and last == first:
                        yield _edges(runs, batch)
                    first = mark if last is None else first
                    runs = []
                runs.append((name, content))
                last, block = mark, content
            names.append(name)
        yield pa.record_batch([batch.column("row"), batch.column("at"), pa.array(names, pa.int64()),
                               pa.nulls(len(names), pa.binary())], ["row", "at", "name", "edge"])
    if runs:
        yield _edges(runs, batch)


def name_blocks(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """(row, at, name): one integer for each distinct ``block`` (binary) of (row, at, block).

    Ranges are cut by hash and row, so copies of one block, however many, are
    dealt to as many tasks as their share of the rows asks for.
    """
    ordered = (blocks.withColumn("mark", F.xxhash64("block")).repartitionByRange("mark", "row")
               .sortWithinPartitions("mark", "block"))
    named = stored(spark, ordered.mapInArrow(name_partition, NAMED_SCHEMA))
    edges = named.where("edge IS NOT NULL")
    # at most the blocks of two hashes for each partition
    joined = edges.join(edges.groupBy("edge").agg(F.min("name").alias("first")), "edge").where("name > first").select(
        "name", "first").distinct()
    return named.where("edge IS NULL").join(F.broadcast(joined), "name", "left").select(
        "row", "at", F.coalesce("first", "name").alias("name"))


def text_blocks(rows: DataFrame, size: int = BLOCK_CHARS) -> DataFrame:
    """(row, at, block): the text cut every ``size`` characters; an empty text is one empty block."""
    cut = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return rows.select("row", F.posexplode(F.when(F.length("text") > size, cut).otherwise(F.array("text")))
                       .alias("at", "block")).withColumn("block", F.col("block").cast("binary"))


def document_names(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """(row, rounds, name) of every distinct (row, text): equal in rounds and name exactly when the texts are equal."""
    names = stored(spark, name_blocks(spark, text_blocks(rows)))
    done, rounds = None, 0
    while True:
        longer = names.where("at > 0").select("row").distinct()
        single = names.join(longer, "row", "left_anti").select("row", F.lit(rounds).alias("rounds"), "name").distinct()
        done = single if done is None else done.union(single)
        rest = names.join(longer, "row", "left_semi")
        if rest.isEmpty():
            return done
        half = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = rest.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            half(0).alias("left"), half(1).alias("right"))
        both = F.concat(F.hex("left"), F.lit(" "), F.coalesce(F.hex("right"), F.lit(""))).cast("binary")
        names = stored(spark, name_blocks(spark, pairs.select("row", "at", both.alias("block"))))
        rounds += 1


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Which row stays of every group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the largest doc_id stays. A null text counts as empty. Rows
    without doc_id stay only where their whole group has none; rows that repeat
    a doc_id and its text are kept or dropped together. Other columns of
    ``docs`` are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = source.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text")
    names = document_names(spark, rows)
    digests = rows.select("row", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    named = stored(spark, digests.join(names, "row")).withColumn("doc_id", F.col("row.doc_id"))
    # stored, so that the join below can split a text that very many documents have
    groups = stored(spark, named.groupBy("rounds", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return named.join(groups, ["rounds", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
