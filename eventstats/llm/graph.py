"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm.batches import stored


def _stars(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    Links hold ``a`` > ``b``. The small star looks at smaller neighbours only,
    the large star moves larger neighbours. The smallest neighbours are stored
    first, so that the join can split a node with very many links.
    """
    spark = links.sparkSession
    if keep_smaller:
        smallest = stored(spark, links.groupBy("a").agg(F.min("b").alias("root")))
        moved = links.join(smallest, "a")
        links = moved.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x"))
        return links.select("x.*").where("a > b").distinct()
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("x")).select("x.*")
    smallest = stored(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        links.groupBy("a").agg(F.min("b").alias("b"))).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every linked node but the smallest of each component.

    ``links`` has two columns a and b of one type that has an order; its own order, repeats and loops do
    not matter. ``component`` is the smallest node reachable. Each step is
    stored, so a lost executor repeats one step only; the number of steps grows
    with the logarithm of the longest chain.
    """
    links = stored(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    state = None
    while True:
        links = stored(spark, _stars(links, False))
        links = stored(spark, _stars(links, True))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
