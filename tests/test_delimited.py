"""Delimited sources: the export and side tables read back exactly what was written."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from eventstats.sources import delimited, ingest
from eventstats.sources.tables import OBSERVATIONS, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _export_style(df):
    """Columns renamed to the export's upper-case headers, all values as text."""
    return df.select([F.col(c).cast("string").alias(c.upper().replace("_", " ")) for c in df.columns])


def _write_text(df, path, sep):
    """Unquoted delimited text as the exports come: values untrimmed, empty and null both empty."""
    (df.write.option("sep", sep).option("header", True).option("quote", "").option("nullValue", "")
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def test_column_names_from_headers():
    assert delimited.column_name("COMMON NAME") == "common_name"
    assert delimited.column_name("GROUP.IDENTIFIER") == "group_identifier"
    assert delimited.column_name(" Last Edited Date ") == "last_edited_date"


def test_export_round_trip(spark, scratch):
    obs = read_table(spark, data_dir("odd"), "observations")
    path = os.path.join(scratch, "export")
    _write_text(_export_style(obs), path, "\t")
    back = delimited.read_export(spark, path)
    assert back.schema == OBSERVATIONS
    expected = ingest.normalise(obs)
    assert _rows(back) == _rows(expected.select(*back.columns))


def test_export_of_one_country_gets_its_name(spark, scratch):
    obs = read_table(spark, data_dir("odd"), "observations").drop("country").limit(20)
    path = os.path.join(scratch, "export")
    _write_text(_export_style(obs), path, "\t")
    both = delimited.read_exports(spark, {"Bhutan": path, "Nepal": path})
    assert {r.country for r in both.select("country").distinct().collect()} == {"Bhutan", "Nepal"}
    assert both.count() == 40


def test_side_tables_and_csv_sink_round_trip(spark, scratch):
    for name, sep in [("observers", "\t"), ("group_accounts", ","), ("event_schedule", ","),
                      ("campus_registrations", ","), ("admin_units", ",")]:
        table = read_table(spark, data_dir("odd"), name)
        target = os.path.join(scratch, name)
        version = delimited.write_csv(spark, table, target) if sep == "," else None
        if version is None:
            version = os.path.join(target, "tsv")
            _write_text(table, version, sep)
        back = delimited.read_delimited(spark, version, name, sep)
        expected = ingest.normalise(table) if name == "observations" else table.select(
            *[F.when(F.trim(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
              for c, t in table.dtypes])
        assert _rows(back) == _rows(expected), name


def test_report_tables_as_csv(spark, scratch):
    from eventstats.plans import queries
    from eventstats.plans.reports import write_tables
    folder = data_dir("sf0.001")
    tables = {"stats_by_state": queries.stats_by_state(spark, folder), "axis_breaks": queries.axis_breaks(spark, folder)}
    out = {r.table: r.rows for r in write_tables(spark, tables, os.path.join(scratch, "csv"), "csv").collect()}
    assert out == {name: df.count() for name, df in tables.items()}
    back = ingest.read_published(spark, os.path.join(scratch, "csv", "stats_by_state"), "csv")
    assert back.columns == tables["stats_by_state"].columns


def test_lines_with_problems_are_kept_aside(spark, scratch):
    """A made-up export: a date that doesn't exist, a word for a number, a line too short and one too long."""
    lines = ["GLOBAL UNIQUE IDENTIFIER\tOBSERVATION DATE\tLATITUDE\tCOMMON NAME", "a\t2025-02-14\t10.5\tMyna", "b\t2025-02-30\tnorth\tMyna",
             "c\t2025-02-14\t \t", "d\t2025-02-14", "e\t2025-02-14\t1\tCrow\textra", "f\t14.02.2025\t2\tCrow"]
    with open(f"{scratch}/export.txt", "w") as file:
        file.write("\n".join(lines) + "\n")
    rows, aside = delimited.import_export(spark, f"{scratch}/export.txt", f"{scratch}/rows", f"{scratch}/aside", "India")
    assert sorted((r.global_unique_identifier, r.latitude, r.country) for r in rows.collect()) == [("a", 10.5, "India"), ("c", None, "India")]
    assert {r.global_unique_identifier: [tuple(p) for p in r.problems] for r in aside.collect()} == {
        "b": [("latitude", "north"), ("observation_date", "2025-02-30")], "f": [("observation_date", "14.02.2025")],
        "d": [("number of fields", lines[4])], "e": [("number of fields", lines[5])]}
    assert {r.column: r.rows for r in delimited.import_problems(aside).collect()} == {
        "latitude": 1, "observation_date": 2, "number of fields": 2}
