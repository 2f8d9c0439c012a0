"""Mixing of sources by temperature, realised as permutations of document blocks.

Each source's share of the tokens is raised to an exponent and normalised. The
exponent is searched so that the mixture meets a target entropy, or so that no
source repeats more often than a limit. The budget lets the least repeated
source pass exactly once: nothing is left out, small sources come again. A
source passes in blocks of documents, in another order each time; its last pass
ends where its budget does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventstats.llm.batches import number_of, stored
from eventstats.llm.running import in_ranges, running
from eventstats.llm.tokens import WordEncoder, default_tokenizer

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
SECTIONS = 32


@dataclass(frozen=True)
class Mixture:
    """weight = share ** exponent / norm; budget in tokens."""
    exponent: float
    norm: float
    total: int
    budget: float
    entropy: float
    repeats: float


def _mixtures(sources: DataFrame, exponents: list[float]) -> list[Mixture]:
    """What each exponent gives, in one pass over the sources."""
    total = sources.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(total)
    sums = [x for a in exponents for x in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]
    *sums, low, high = sources.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)],
                                   F.min(share).alias("low"), F.max(share).alias("high")).first()
    # with exponents up to 1, the largest source repeats least
    return [Mixture(a, z, total, total * z * high ** (1 - a), float(np.log(z) - a * s / z), (high / low) ** (1 - a))
            for a, z, s in zip(exponents, sums[::2], sums[1::2])]


def find_mixture(sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> Mixture:
    """The smallest exponent from 0 (all sources alike) to 1 (as they are) that keeps to ``max_repeats``.

    With ``entropy``, the exponent whose mixture has that entropy, or the next
    one that the repetition limit allows. ``sources`` holds tokens by source.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        grid = np.linspace(low, high, SECTIONS + 1).tolist()
        fits = [m for m in _mixtures(sources, grid)
                if m.repeats <= max_repeats * (1 + 1e-9) and (entropy is None or m.entropy <= entropy)]
        best = fits[0] if fits else _mixtures(sources, [1.0])[0]
        at = grid.index(best.exponent)
        low, high = grid[max(0, at - 1)], best.exponent
    return best


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of a text and one for its end, so that no document weighs nothing."""
    return number_of(text, lambda texts: [len(x) // 2 + 1 for x in WordEncoder.shared(tokenizer).encode(texts)])


def _marked(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(source, tokens, place, row): place orders the documents of a source, row holds all columns of ``docs``."""
    text = F.col("text").cast("string")
    return docs.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       count_tokens(text, tokenizer).alias("tokens"), F.xxhash64("doc_id", F.length(text)).alias("place"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def block_schedule(marks: DataFrame, sources: DataFrame) -> DataFrame:
    """Passes of every block: source, block, pass, position, cutoff.

    ``position`` (0 to 1) is the block's turn in the whole mixture. Only the
    block in which a source's budget ends has a cutoff: the last place it gives.
    """
    blocks = marks.join(sources, "source").groupBy("source", _block().alias("block")).agg(F.sum("tokens").alias("size"))
    turns = blocks.join(sources, "source").withColumn(
        "pass", F.explode(F.sequence(F.lit(0), (F.ceil("repeats") - 1).cast("int"))))
    # a source may have very many blocks, so their order in a pass is worked out by several tasks
    turns = turns.withColumns({"turn": F.struct("source", "pass"), "place": F.xxhash64("source", "block", "pass"), "so_far": F.col("size")})
    turns = running(in_ranges(marks.sparkSession, turns, "turn", ["place", "block"]), "turn", ["place", "block"], ["so_far"])
    left = (F.col("repeats") - F.col("pass")) * F.col("tokens_of_source") - F.col("before")
    turns = stored(marks.sparkSession, turns.drop("turn", "place", "task").withColumn(
        "before", F.col("so_far") - F.col("size")).withColumn("left", left).where("left > 0.5"))
    ending = turns.where("left < size - 0.5").select("source", "block", "left", "pass")
    inside = Window.partitionBy("source", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (marks.join(sources, "source").withColumn("block", _block()).join(ending, ["source", "block"])
            .withColumn("taken", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).where("taken < left")
            .groupBy("source", "block", "pass").agg(F.max("place").alias("cutoff")))
    position = (F.col("pass") + F.col("before") / F.col("tokens_of_source")) / F.col("repeats")
    return turns.join(cuts, ["source", "block", "pass"], "left").select(
        "source", "block", "pass", position.alias("position"), "cutoff")


def _block() -> Column:
    return F.pmod(F.xxhash64("place"), F.col("blocks"))


def mixed(spark: SparkSession, docs: DataFrame, max_repeats: float = MAX_REPEATS,
          entropy: float | None = None, tokenizer: str | None = None) -> DataFrame:
    """Documents as often as the mixture asks: source, tokens, pass, position, row (all columns of ``docs``).

    Sorted by position, the rows are the mixture in training order. Every row
    comes at least once. A null source counts as the one with an empty name, a
    null text as empty; an empty table gives no rows. ``tokens`` are those of the
    tokenizer file, by default the one for packing, with an end mark.
    """
    marked = stored(spark, _marked(docs, tokenizer or default_tokenizer()))
    marks = marked.select("source", "tokens", "place")
    totals = stored(spark, marks.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    if totals.isEmpty():
        return marked.select("source", "tokens", F.lit(0).alias("pass"), F.lit(0.0).alias("position"), "row")
    mixture = find_mixture(totals, max_repeats, entropy)
    weight = F.pow(F.col("tokens") / F.lit(mixture.total), F.lit(mixture.exponent)) / mixture.norm
    repeats = F.greatest(F.round(weight * mixture.budget / F.col("tokens"), 9), F.lit(1.0))
    sources = stored(spark, totals.select("source", F.col("tokens").alias("tokens_of_source"), repeats.alias("repeats"),
                                          F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("blocks")))
    schedule = stored(spark, block_schedule(marks, sources))
    rows = marked.join(sources.select("source", "blocks"), "source").withColumn("block", _block())
    return rows.join(schedule, ["source", "block"]).where("cutoff IS NULL OR place <= cutoff").select(
        "source", "tokens", "pass", "position", "row")
