"""Event statistics for bird-observation snapshots, on Spark.

The library turns an observation export (one row per species per checklist)
and a schedule of public birding events into the tables of an event report:
headline measures, per-region and per-day counts, reporting frequencies,
top contributors, year-on-year change, campus summaries, map layers and the
sentences of a short report.

Layout:

* ``sources``   - typed readers for the input tables and the export ingest.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named queries over a folder of tables, and whole reports.
* ``streaming`` - Structured Streaming jobs (record upsert, live tally).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
