"""Ingest, merge and streaming jobs: laws of the upsert and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import subprocess
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventstats.operators import clean, schedule
from eventstats.plans import queries
from eventstats.plans.params import NATIONAL_EVENT
from eventstats.plans.reports import DONE_MARKER, run_due_reports
from eventstats.sources import ingest, records
from eventstats.sources.tables import SCHEMAS, read_table
from eventstats.streaming import jobs

COLS = ingest.MERGE_COLUMNS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def clean_odd(spark):
    """The odd tables' export, ingested once into a clean table for this module."""
    clean = os.path.join(tempfile.mkdtemp(prefix="eventstats-clean-"), "clean")
    ingest.ingest_snapshot(spark, data_dir("odd"), clean)
    return clean


def _rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_merge_is_order_free_and_idempotent(spark, scratch):
    obs = read_table(spark, data_dir("odd"), "observations").select(*COLS)
    a = obs.where(F.col("last_edited_date") < F.lit(dt.datetime(2022, 1, 1)))
    b = obs.where(F.col("last_edited_date") >= F.lit(dt.datetime(2022, 1, 1)))
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    ingest.merge_into(spark, one, a, COLS)
    counts = ingest.merge_into(spark, one, b, COLS)
    ingest.merge_into(spark, one, b, COLS)
    ingest.merge_into(spark, two, b, COLS)
    ingest.merge_into(spark, two, a, COLS)
    batch = ingest.merge_versions(obs, obs.limit(0), COLS)
    assert _rows(ingest.read_records(spark, one)) == _rows(ingest.read_records(spark, two)) == _rows(batch)
    old, new = ({r[0] for r in x.select("global_unique_identifier").collect()} for x in (a, b))
    assert counts == {"inserted": len(new - old), "updated": len(new & old)}


def test_ingest_is_repeatable(spark, scratch):
    target, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    first = ingest.ingest_snapshot(spark, data_dir("odd"), target, bad)
    again = ingest.ingest_snapshot(spark, data_dir("odd"), target, bad)
    assert first == again
    assert first.kept + first.dropped <= first.read
    table = ingest.read_records(spark, target)
    assert table.select("global_unique_identifier").distinct().count() == table.count() == first.kept
    assert set(table.columns) >= {"year", "month", "group_id"}


def test_ingest_writes_few_files_per_month(spark, scratch):
    read_table(spark, data_dir("sf0.01"), "observations").repartition(12).write.parquet(f"{scratch}/observations.parquet")
    ingest.ingest_snapshot(spark, scratch, f"{scratch}/clean")
    months = glob.glob(f"{scratch}/clean/bucket=*/version=*/year=*/month=*")
    assert len(months) > 12 and len(glob.glob(f"{scratch}/clean/**/*.parquet", recursive=True)) < 2 * len(months)


def _shuffled(spark):
    """Bytes of shuffle files on the session's disk."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(os.path.getsize(f) for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data"))


def test_ingest_shuffles_a_row_once(spark, scratch):
    before, export = _shuffled(spark), data_dir("sf0.01")
    counts = ingest.ingest_snapshot(spark, export, f"{scratch}/clean")
    assert _shuffled(spark) - before < 300 * counts.read


def test_merges_of_exports_shuffle_little_and_write_few_files(spark, scratch):
    obs, cut = read_table(spark, data_dir("sf0.01"), "observations"), F.lit(dt.datetime(2022, 1, 1))
    before = _shuffled(spark)
    for part in (obs.where(F.col("last_edited_date") < cut), obs.where(F.col("last_edited_date") >= cut)):
        ingest.merge_export(spark, f"{scratch}/clean", part)
    assert _shuffled(spark) - before < 500 * obs.count()
    months = glob.glob(f"{scratch}/clean/bucket=*/version=*/year=*/month=*")
    assert len(months) < 2 * obs.select(F.date_trunc("month", "observation_date")).distinct().count()


def _read(spark):
    """Bytes that the session has read from files, without shuffles."""
    return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_a_merge_reads_its_rows_few_times(spark, scratch):
    obs, cut = read_table(spark, data_dir("sf0.01"), "observations"), F.lit(dt.datetime(2022, 1, 1))
    ingest.merge_export(spark, f"{scratch}/clean", obs.where(F.col("last_edited_date") < cut))
    before = _read(spark)
    ingest.merge_export(spark, f"{scratch}/clean", obs.where(F.col("last_edited_date") >= cut))
    read, start = _read(spark) - before, _read(spark)
    for table in (obs, ingest.read_records(spark, f"{scratch}/clean")):
        table.write.format("noop").mode("overwrite").save()
    assert read < 3 * (_read(spark) - start)


def test_merge_counts_of_odd_records(spark, scratch):
    # made-up records: an edit, another value of the same time, one without id, one without time, and a new one twice
    day = [dt.datetime(2024, 1, n) for n in (1, 2, 3)]
    old = [("a", day[0], "S1", "1"), ("b", day[0], "S1", "1"), (None, day[0], "S1", "1"), ("c", None, "S1", "1"), ("e", day[1], "S1", "1")]
    new = [("a", day[1], "S1", "2"), ("a", day[2], "S1", "3"), ("b", day[0], "S1", "2"), (None, day[1], "S1", "2"),
           ("c", day[0], "S1", "2"), ("d", day[0], "S1", "2"), ("d", day[0], "S1", "2"), ("e", day[0], "S1", "2")]
    schema = read_table(spark, data_dir("odd"), "observations").select(*COLS).schema
    old, new = (spark.createDataFrame(rows, schema) for rows in (old, new))
    for buckets in (1, 8):
        table = f"{scratch}/{buckets}"
        assert ingest.merge_into(spark, table, old.limit(0), buckets=buckets) == {"inserted": 0, "updated": 0}
        assert ingest.merge_into(spark, table, old, buckets=buckets) == {"inserted": 5, "updated": 0}
        assert ingest.merge_into(spark, table, new) == {"inserted": 3, "updated": 1}
        assert sorted(map(tuple, ingest.read_records(spark, table).collect()), key=str) == sorted([
            ("a", day[2], "S1", "3"), ("b", day[0], "S1", "2"), (None, day[1], "S1", "2"), ("c", day[0], "S1", "2"),
            ("d", day[0], "S1", "2"), ("e", day[1], "S1", "1")], key=str)


def test_scorecard_of_all_events_shuffles_no_whole_rows(spark):
    before, rows = _shuffled(spark), read_table(spark, data_dir("sf0.1"), "observations").count()
    queries.all_events_scorecard(spark, data_dir("sf0.1")).collect()
    assert _shuffled(spark) - before < 40 * rows


def test_checklist_summary_shuffles_a_row_once(spark):
    before, rows = _shuffled(spark), read_table(spark, data_dir("sf0.1"), "observations").count()
    queries.checklist_summary(spark, data_dir("sf0.1")).collect()
    assert _shuffled(spark) - before < 50 * rows


def test_checklist_summary_counts_names_of_odd_rows(spark, scratch):
    # made-up rows: a repeated name, another category, missing names and categories, and rows without a checklist id
    names = [("S1", "species", "Crow"), ("S1", "issf", "Crow"), ("S1", "species", "Kite"), ("S1", "spuh", "duck sp."),
             ("S1", "species", None), ("S2", "spuh", "duck sp."), ("S2", None, "Kite"), (None, "species", "Kite"), (None, "issf", "Crow")]
    row = {name: None for name in SCHEMAS["observations"].names} | {"last_edited_date": dt.datetime(2024, 1, 1)}
    made = [row | {"global_unique_identifier": f"G{i}", "sampling_event_identifier": sei, "category": category, "common_name": name}
            for i, (sei, category, name) in enumerate(names)]
    spark.createDataFrame(made, SCHEMAS["observations"]).write.parquet(f"{scratch}/observations.parquet")
    found = queries.checklist_summary(spark, scratch)
    assert {r[0]: r.species for r in found.collect()} == {"S1": 2, "S2": 0, None: 2}
    assert found.schema["species"].dataType.simpleString() == "bigint"


def test_ids_that_share_a_mark_keep_their_rows(spark, monkeypatch):
    obs = read_table(spark, data_dir("odd"), "observations").select(*COLS)
    want = _rows(clean.latest_versions(obs))
    monkeypatch.setattr(clean, "MARK_WORDS", 1)
    assert _rows(clean.latest_versions(obs)) == want and len(want) == obs.select(COLS[0]).distinct().count()


def test_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    obs, table = read_table(spark, data_dir("odd"), "observations").select(*COLS), f"{scratch}/records"
    ingest.merge_into(spark, table, obs, buckets=8)
    before = records.snapshot(spark, table)
    # a made-up later edit of one record
    first = ingest.read_records(spark, table).first().asDict() | {"last_edited_date": dt.datetime(2099, 1, 1)}
    edit = spark.createDataFrame([first], obs.schema)
    assert ingest.merge_into(spark, table, edit) == {"inserted": 0, "updated": 1}
    after = records.snapshot(spark, table)
    assert len(before.versions) == 8 and sum(after.versions[b] != v for b, v in before.versions.items()) == 1
    assert ingest.merge_into(spark, table, edit.limit(0)) == {"inserted": 0, "updated": 0}
    assert ingest.read_records(spark, table).count() == obs.select("global_unique_identifier").distinct().count()


def test_a_stopped_write_stays_unseen(spark, scratch, monkeypatch):
    obs, table = read_table(spark, data_dir("odd"), "observations").select(*COLS), f"{scratch}/records"
    old = obs.where(F.col("last_edited_date") < F.lit(dt.datetime(2022, 1, 1)))
    ingest.merge_into(spark, table, old)
    rows, rename = _rows(ingest.read_records(spark, table)), records._rename

    def stop_before_the_snapshot(session, source, target):
        if records.SNAPSHOTS in target:
            raise OSError("stopped")
        rename(session, source, target)

    monkeypatch.setattr(records, "_rename", stop_before_the_snapshot)
    with pytest.raises(OSError):
        ingest.merge_into(spark, table, obs)
    monkeypatch.undo()
    assert _rows(ingest.read_records(spark, table)) == rows
    ingest.merge_into(spark, table, obs)
    assert _rows(ingest.read_records(spark, table)) == _rows(ingest.merge_versions(obs, obs.limit(0), COLS))


def test_only_blank_text_becomes_null(spark):
    # made-up texts: every kind of white space alone, around and inside text, and spaces that aren't trimmed
    texts = [None, "", " ", "\t\n\r\x0b\x0c ", " \n a b\t ", "a ", "\u00a0", "\u3000 ", " é"]
    found = ingest.normalise(spark.createDataFrame([{c: t for c in ingest.TEXT_FIELDS} for t in texts], ", ".join(
        f"{c} string" for c in ingest.TEXT_FIELDS)))
    kept = [t if t and t.strip(ingest.WHITE_SPACE) else None for t in texts]
    for text, row in zip(kept, found.collect(), strict=True):
        assert row.breeding_code == (text and text.strip(ingest.WHITE_SPACE))
        assert {row[c] for c in ingest.TEXT_FIELDS if c != "breeding_code"} == {text}


def test_quality_report_fails_on_missing_fields(spark):
    # a made-up export row without its checklist id
    obs = read_table(spark, data_dir("odd"), "observations").limit(1).withColumn(
        "sampling_event_identifier", F.lit(None).cast("string"))
    with pytest.raises(ValueError):
        ingest.quality_report(obs, read_table(spark, data_dir("odd"), "observers"), fail_on_missing=True)


def test_stream_merge_equals_batch_merge(spark):
    folder = data_dir("sf0.01")
    streamed = queries.snapshot_stream_merge(spark, folder)
    obs = read_table(spark, folder, "observations").select(*COLS)
    batch = ingest.merge_versions(obs, obs.limit(0), COLS).select(*streamed.columns)
    assert _rows(streamed) == _rows(batch)


def test_streams_read_a_folder_of_part_files_like_a_single_file(spark, scratch):
    for name in ("observations", "event_schedule"):
        read_table(spark, data_dir("odd"), name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for query in (queries.snapshot_stream_merge, queries.live_event_tally):
        assert _rows(query(spark, scratch)) == _rows(query(spark, data_dir("odd")))


def test_reports_run_on_a_merged_clean_table(spark, scratch):
    """An export taken in two parts, the second merged into the first's clean table, reports like the whole."""
    obs, cut = read_table(spark, data_dir("odd"), "observations"), F.lit(dt.datetime(2022, 1, 1))
    table = os.path.join(scratch, "clean")
    for part in (obs.where(F.col("last_edited_date") < cut), obs.where(F.col("last_edited_date") >= cut)):
        ingest.merge_export(spark, table, part)
    assert glob.glob(f"{table}/bucket=*/version=*/year=*/month=*/*.parquet")
    raw = [_rounded(q(spark, data_dir("odd"))) for q in (queries.overall_stats, queries.stats_by_year)]
    spark.conf.set(queries.CLEAN_TABLE_SETTING, table)
    try:
        assert [_rounded(q(spark, data_dir("odd"))) for q in (queries.overall_stats, queries.stats_by_year)] == raw
    finally:
        spark.conf.unset(queries.CLEAN_TABLE_SETTING)


def test_mountain_report_history_has_the_scope_of_its_edition(spark):
    from eventstats.plans.reports import multiregional_tables
    from eventstats.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.01"))
    tables = multiregional_tables(spark, t)
    now, past = tables["overall_stats"].first(), tables["stats_by_country_year"].where("edition = 2025").collect()
    assert now.lists_all == sum(r.lists_all for r in past) > 0
    t.release()


def test_late_checklist_and_edit_restate_their_event_only(spark, scratch):
    # made-up records: one entered late, one edited late, one untouched; account g1 belongs to a group
    day, other = dt.date(2025, 2, 15), dt.date(2024, 2, 15)
    early, late = dt.datetime(2025, 2, 20), dt.datetime(2025, 6, 1)
    rows = [("a", early, day, "S1", "o1", "Myna"), ("a", late, day, "S1", "o1", "Crow"), ("a", late, day, "S1", "o1", "Crow"),
            ("b", late, day, "S2", "o2", "Crow"), ("c", early, other, "S3", "o1", "Myna"), ("d", late, other, "S4", "g1", "Crow")]
    names = ["global_unique_identifier", "last_edited_date", "observation_date", "sampling_event_identifier",
             "observer_id", "common_name"]
    spark.createDataFrame(rows, names).withColumn("category", F.lit("species")).write.parquet(f"{scratch}/observations.parquet")
    spark.createDataFrame([("Count", "GBBC", None, d.year, d, d) for d in (day, other)],
                          SCHEMAS["event_schedule"]).write.parquet(f"{scratch}/event_schedule.parquet")
    spark.createDataFrame([("g1", "A club", 1, 0)], SCHEMAS["group_accounts"]).write.parquet(f"{scratch}/group_accounts.parquet")
    found = {r.edition: tuple(r)[3:] for r in queries.report_restatement(spark, scratch).collect()}
    assert found == {2025: (1, 1, 1, 2, 1, 2, True), 2024: (1, 1, 1, 1, 1, 1, False)}


def test_stream_merge_restarts_without_doubling(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    obs = read_table(spark, data_dir("odd"), "observations")
    obs.where(F.col("last_edited_date") >= F.lit(dt.datetime(2022, 1, 1))).write.parquet(os.path.join(src, "b1"))
    jobs.stream_merge(jobs.observation_stream(spark, src + "/*"), table, ckpt).awaitTermination()
    obs.where(F.col("last_edited_date") < F.lit(dt.datetime(2022, 1, 1))).write.parquet(os.path.join(src, "b2"))
    jobs.stream_merge(jobs.observation_stream(spark, src + "/*"), table, ckpt).awaitTermination()
    batch = ingest.merge_versions(obs.select(*COLS), obs.select(*COLS).limit(0), COLS)
    assert _rows(ingest.read_records(spark, table).select(*COLS)) == _rows(batch)


def test_live_tally_equals_batch_counts(spark):
    folder = data_dir("sf0.01")
    live = {r.state_code: (r.lists_all, r.participants) for r in queries.live_event_tally(spark, folder).collect()}
    obs = read_table(spark, folder, "observations")
    windows = schedule.event_windows(read_table(spark, folder, "event_schedule"), NATIONAL_EVENT)
    batch = (obs.where(schedule.date_in_windows(windows) & F.col("state_code").isNotNull())
             .groupBy("state_code").agg(F.count_distinct("sampling_event_identifier"),
                                        F.count_distinct("observer_id")).collect())
    assert live == {r[0]: (r[1], r[2]) for r in batch}


def test_report_run_resumes(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "reports")
    first = _rows(run_due_reports(spark, folder, out, 2025, [2]))
    marker = os.path.join(out, "GBBC", "2025", "GBBC_2025", DONE_MARKER)
    assert os.path.exists(marker)
    stamp = os.path.getmtime(os.path.join(out, "GBBC", "2025", "GBBC_2025", "overall_stats"))
    second = _rows(run_due_reports(spark, folder, out, 2025, [2]))
    assert first == second
    assert os.path.getmtime(os.path.join(out, "GBBC", "2025", "GBBC_2025", "overall_stats")) == stamp


def test_report_run_resumes_in_another_application(spark, scratch):
    """A second application with the same setting finds the finished reports; a changed export gets new ones."""
    base, shared = os.path.join(scratch, "tables"), os.path.join(scratch, "shared")
    shutil.copytree(data_dir("sf0.001"), base, copy_function=shutil.copyfile)
    code = f"""
from eventstats.plans import queries
from eventstats.session import build_session
spark = build_session("local[4]", 4, extra={{"spark.checkpoint.dir": {shared!r}}})
rows = sorted(tuple(r) for r in queries.event_report_run(spark, {base!r}, release_months=[1]).collect())
print("ROWS", rows)
"""

    def run() -> tuple[str, dict[str, float]]:
        done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True,
                              cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        markers = glob.glob(f"{shared}/**/{DONE_MARKER}", recursive=True)
        return done.stdout.split("ROWS")[1], {m: os.path.getmtime(m) for m in markers}

    first, again = run(), run()
    assert first == again and first[1]
    export = os.path.join(base, "observations.parquet")
    rows = pq.read_table(export)
    # a made-up newer export, in which every record falls on a day and in the state of the event
    for name, value in (("observation_date", dt.date(2025, 1, 18)), ("state_code", "IN-TN")):
        rows = rows.set_column(rows.column_names.index(name), name, pa.array([value] * len(rows)))
    pq.write_table(rows, export)
    rows_now, markers = run()
    assert rows_now != first[0] and len(markers) == 2 * len(first[1])


def test_species_list_is_written_under_its_event(spark):
    listed = queries.species_list(spark, data_dir("sf0.01"))
    [file] = listed.inputFiles()
    assert f"/{NATIONAL_EVENT.short_code}/{NATIONAL_EVENT.edition}/" in file
    held = pq.ParquetFile(file.removeprefix("file://")).read().to_pylist()
    assert held == [r.asDict() for r in listed.collect()] and held
    places = [r["sort_order"] for r in held if r["sort_order"] is not None]
    assert places == sorted(places)


def test_publish_adds_a_version_and_keeps_the_earlier_one(spark, scratch):
    target = os.path.join(scratch, "table")
    first = ingest.publish(spark, spark.range(3), target)
    second = ingest.publish(spark, spark.range(5), target)
    assert ingest.current_version(spark, target) == second
    assert ingest.read_published(spark, target).count() == 5
    assert os.path.isdir(first) and spark.read.parquet(first).count() == 3
    assert not [n for n in os.listdir(target) if n.startswith("_staging")]


def test_report_frees_only_its_own_frames(spark):
    mine = spark.range(10).persist()
    mine.count()
    queries.simple_report(spark, data_dir("sf0.001"))
    assert mine.storageLevel.useMemory
    mine.unpersist()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
