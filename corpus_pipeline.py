"""Preparation of a training corpus: filter, deduplicate, mix and pack ``documents``.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last return the columns of ``docs``. ``run`` stores every stage's
result, so a stage starts from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm import curve_packing, line_dedup, quality_ranking, simhash_links, temperature_mixing
from eventstats.llm.batches import restored, stored
from eventstats.llm.queries import fit_quality, read_table
from eventstats.llm.tokens import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    found = quality_ranking.scored(docs, fit_quality(spark, docs, sf_dir))
    return restored(found.where("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return restored(line_dedup.without_repeated_lines(spark, docs), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates, of its smallest doc_id; rows without doc_id all stay."""
    rows = stored(spark, docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        simhash_links.fingerprint_of(F.col("text")).alias("fingerprint"), F.monotonically_increasing_id().alias("place")))
    first = simhash_links.first_rows(spark, rows.select("doc_id", "fingerprint", "place"))
    others = rows.where("doc_id IS NOT NULL").select("place").join(first, "place", "left_anti")
    return rows.join(others, "place", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mixture of sources asks."""
    return temperature_mixing.mixed(spark, docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces that fill the training sequences."""
    return curve_packing.pack_documents(spark, docs, default_tokenizer(), copies_apart=True).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
