"""Delimited text sources (the raw export, account and sheet files) and CSV sinks.

The observation export arrives as tab-separated text: a header row of
upper-case names with spaces ("COMMON NAME"), no quoting, and an empty field
or a single space for a missing value. Account lists, the event schedule,
campus sheets, taxonomy, priority and admin lists arrive as comma- or
tab-separated files with their own headers. Every reader maps header names to
the library's snake_case columns, keeps the declared columns (others are
dropped at the scan, so they are never parsed into rows), turns blank text
into null and casts to the declared types. ``read_export`` turns a value that
does not parse into null. ``import_export`` keeps such rows aside, as they came
and with the reason, and ``import_problems`` counts them.

CSV outputs are written as folders of part files through the same versioned
publishing as Parquet tables, so no table is funnelled through one task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ingest import publish, read_published
from .tables import OBSERVATIONS, SCHEMAS


def column_name(header: str) -> str:
    """Header text to a column name: "COMMON NAME" and "COMMON.NAME" both give common_name."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def _texts(raw: DataFrame, schema: T.StructType) -> dict[str, Column]:
    """The text of each declared column that the frame has, blank text as null."""
    present = {column_name(c): F.col(f"`{c}`") for c in raw.columns}
    return {f.name: F.when(F.trim(present[f.name]) != "", present[f.name]) for f in schema.fields if f.name in present}


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of ``schema`` from a frame of text columns; absent ones are null."""
    texts = _texts(raw, schema)
    return raw.select(*[texts.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _read_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """All columns as text. Tab files come unquoted; comma files use standard CSV quoting."""
    return (spark.read.option("sep", sep).option("header", True).option("quote", '"' if sep == "," else "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))


def read_export(spark: SparkSession, path: str, country: str | None = None) -> DataFrame:
    """The tab-separated observation export at ``path`` with the declared observation columns.

    ``country`` fills the country column when the file has none (one export
    per country); breeding codes are trimmed.
    """
    return _finished(_read_text(spark, path, "\t"), country)


def _finished(raw: DataFrame, country: str | None) -> DataFrame:
    rows = _typed(raw, OBSERVATIONS)
    if country is not None:
        rows = rows.withColumn("country", F.coalesce(F.col("country"), F.lit(country)))
    return rows.withColumn("breeding_code", F.trim("breeding_code"))


BROKEN_LINE = "_corrupt_record"
WRONG_FIELDS = "number of fields"


def checked_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's lines as text with ``problems``: (column, value) of each value that does not parse.

    A line with too few or too many fields has one problem, the line itself.
    """
    header = _read_text(spark, path, "\t").schema
    whole = T.StructType([*header.fields, T.StructField(BROKEN_LINE, T.StringType())])
    raw = (spark.read.schema(whole).option("sep", "\t").option("header", True).option("quote", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("columnNameOfCorruptRecord", BROKEN_LINE).csv(path))
    texts, problem = _texts(raw, OBSERVATIONS), lambda column, value: F.struct(F.lit(column).alias("column"), value.alias("value"))
    unparsed = F.array(*[F.when(texts[f.name].isNotNull() & texts[f.name].try_cast(f.dataType).isNull(), problem(f.name, texts[f.name]))
                         for f in OBSERVATIONS.fields if f.name in texts and not isinstance(f.dataType, T.StringType)])
    line = F.col(BROKEN_LINE)
    return raw.withColumn("problems", F.when(line.isNotNull(), F.array(problem(WRONG_FIELDS, line))).otherwise(
        F.filter(unparsed, lambda p: p.isNotNull())))


def import_export(spark: SparkSession, path: str, target: str, aside: str, country: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the text export at ``path``: typed rows go to ``target``, lines with a problem to ``aside``; returns both.

    What is kept aside has the fields as they came, under the column names, and
    ``problems``; once mended, it can be imported like any export.
    """
    lines = checked_export(spark, path)
    publish(spark, _finished(lines.where("size(problems) = 0"), country), target)
    broken = lines.where("size(problems) > 0")
    publish(spark, broken.select(*[F.col(f"`{c}`").alias(column_name(c)) for c in broken.columns if c not in (BROKEN_LINE, "problems")],
                                 "problems"), aside)
    return read_published(spark, target), read_published(spark, aside)


def import_problems(aside: DataFrame) -> DataFrame:
    """(column, rows, example): how many lines kept aside have a problem in each column."""
    return aside.select(F.explode("problems").alias("p")).groupBy(F.col("p.column").alias("column")).agg(
        F.count("*").alias("rows"), F.min("p.value").alias("example"))


def read_exports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Exports of several countries ({country: path}) as one frame, columns matched by name."""
    frames = [read_export(spark, path, country) for country, path in sorted(paths.items())]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """A side table (``observers``, ``group_accounts``, ``event_schedule``, ...) from a delimited file."""
    return _typed(_read_text(spark, path, sep), SCHEMAS[name])


def write_csv(spark: SparkSession, df: DataFrame, target: str) -> str:
    """Publish ``df`` as a new version of a CSV table (header in every part file)."""
    return publish(spark, df, target, fmt="csv")


__all__ = ["column_name", "read_export", "read_exports", "checked_export", "import_export", "import_problems", "read_delimited", "write_csv"]
