"""Named queries of the corpus operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstats.llm import (block_naming, curve_packing, line_dedup, maxscore_search, personal_data, quality_ranking,
                            simhash_links, substring_dedup, temperature_mixing, token_lengths)
from eventstats.llm.batches import stored
from eventstats.llm.tokens import default_tokenizer

HELD_OUT_FOLD, FOLDS = 0, 5
QUERY_STEP, NEIGHBOURS = 50, 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def digest(text: str) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(F.col(text).cast("binary"), 256)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def substring_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same 50 words in a row."""
    kept = substring_dedup.without_repeated_spans(spark, read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256"))


def context_limit_totals(spark: SparkSession, base: str) -> DataFrame:
    """For every context limit: how many documents fit it, and how many tokens it keeps and cuts."""
    lengths = token_lengths.length_histogram(read_table(spark, base, "documents"), default_tokenizer())
    return token_lengths.context_totals(stored(spark, lengths))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of documents that fill sequences of 4096 tokens, like documents together."""
    pieces = curve_packing.pack_documents(spark, read_table(spark, base, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document's turns in a mixture in which small sources repeat up to twice."""
    turns = temperature_mixing.mixed(spark, read_table(spark, base, "documents"))
    return turns.select(F.col("row.doc_id").alias("doc_id"), "source", "tokens", "pass", "position")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that links of at most 4 bits lead to."""
    found = simhash_links.near_duplicates(spark, read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return block_naming.exact_duplicates(spark, read_table(spark, base, "documents"))


def fit_quality(spark: SparkSession, docs: DataFrame, base: str) -> dict:
    """The quality model fitted on the labels outside the held-out fold."""
    return quality_ranking.train(docs, read_table(spark, base, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, base, "documents")
    found = quality_ranking.scored(docs, fit_quality(spark, docs, base))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """Lines that each document loses because an earlier one has them."""
    kept = line_dedup.without_repeated_lines(spark, read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.span_summary(personal_data.personal_data(read_table(spark, base, "documents")))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    vectors = maxscore_search.integer_vectors(read_table(spark, base, "embeddings"))
    asked = vectors.where(F.col("vec_id") % QUERY_STEP == 0)
    return maxscore_search.top_matches(spark, vectors, asked, NEIGHBOURS)
