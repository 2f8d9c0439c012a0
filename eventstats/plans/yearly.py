"""Yearly figures of an event that follow the clean table: after a merge, only the editions it touched are counted again.

The measures of an edition count distinct things, so a row that goes can't just
be taken off. What they count is therefore stored as tokens with the number of
rows that give each one. The buckets that a merge rewrote are compared with the
versions counted last: their rows of before take their tokens away, those of now
add theirs, and a token without rows is gone. Both sides of an untouched record
cancel out.

Each update is one folder with the tokens and figures of its editions and the
versions it has counted, made visible by one rename. A stopped update leaves
nothing behind, and the next one does its work too, whatever was merged since.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import prepare, schedule, stats
from ..session import filesystem, work_path
from ..sources.records import read_versions, snapshot
from ..sources.tables import Tables

FIGURES = "edition int, species long, lists_all long, lists_unique long, lists_complete long, participants long, " \
          "locations long, person_hours double"
TOKENS = "m int, v string, d int, n int, rows long, edition int"


class YearlyFigures:
    """Figures of every edition of an event, kept at ``root``.

    ``t`` reads a clean table. A folder belongs to one event, schedule and list of
    group accounts; when one of them changes, begin a new one.
    """

    def __init__(self, spark: SparkSession, t: Tables, short_code: str, root: str):
        self.spark, self.t, self.code, self.root = spark, t, short_code, root.rstrip("/")

    def _updates(self) -> list[str]:
        fs, folder = filesystem(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if not n.startswith(("_", ".")))

    def _latest(self) -> DataFrame:
        """The newest figures of each edition, with the update they come from."""
        parts = [self.spark.createDataFrame([], f"{FIGURES}, update string")]
        if names := self._updates():
            read = self.spark.read.schema(FIGURES).parquet(*[f"{self.root}/{n}/figures" for n in names])
            parts = [read.withColumn("update", F.element_at(F.split(F.input_file_name(), "/"), -3))]
        rows = parts[0]
        return rows.groupBy("edition").agg(F.max_by(F.struct(*rows.columns), "update").alias("_r")).select("_r.*")

    def table(self) -> DataFrame:
        """The headline measures of every edition with rows, as counted by the last update."""
        return self._latest().where("lists_all > 0").drop("update")

    def _tokens(self, schema: StructType, versions: dict[str, str]) -> DataFrame:
        """Tokens by edition of the rows in some versions of buckets."""
        days = schedule.edition_days(self.t.event_schedule, self.code)
        bounds = schedule.collect_window_bounds(days)
        rows = read_versions(self.spark, self.t.clean_observations, schema, versions)
        mine = prepare.finished(rows.where(schedule.date_in_windows(bounds)), self.t, spare=True)
        return stats.token_rows(mine.join(F.broadcast(days), mine["observation_date"] == days["day"]), ["edition"])

    def update(self) -> list[int]:
        """Count what has changed in the clean table since the last update; returns the editions counted again."""
        state, names = snapshot(self.spark, self.t.clean_observations), self._updates()
        counted = self.spark.read.parquet(f"{self.root}/{names[-1]}/counted").first().versions if names else {}
        changed = {b for b in state.versions.keys() | counted.keys() if state.versions.get(b) != counted.get(b)}
        if not changed:
            return []
        schema = StructType.fromJson(state.schema)
        after, before = (self._tokens(schema, {b: v for b, v in x.items() if b in changed}) for x in (state.versions, counted))
        key = ["edition", *stats.TOKEN]
        moved = after.unionByName(before.withColumn("rows", -F.col("rows"))).groupBy(*key).agg(F.sum("rows").alias("rows"))
        folder = work_path(self.spark, "yearly")
        moved.where("rows <> 0").write.parquet(folder)
        moved = self.spark.read.parquet(folder)
        # a few editions
        editions = sorted(r.edition for r in moved.select("edition").distinct().collect())
        self._publish(editions, moved, dict(state.versions))
        return editions

    def _publish(self, editions: list[int], moved: DataFrame, versions: dict[str, str]) -> None:
        stamp = f"{time.time_ns():020d}_{uuid.uuid4().hex}"
        staging = f"{self.root}/_staging_{stamp}"
        held = self._latest().where(F.col("edition").isin(editions)).select("edition", "update").collect()
        known = [self.spark.read.schema(TOKENS).option("basePath", f"{self.root}/{r.update}/tokens").parquet(
            f"{self.root}/{r.update}/tokens/edition={r.edition}") for r in held]
        # an edition keeps a mark without rows, so that its folder is there even when all of its tokens are gone
        tokens = self.spark.createDataFrame([(-1, None, None, None, 0, e) for e in editions], TOKENS)
        for part in [moved, *known]:
            tokens = tokens.unionByName(part)
        whole = tokens.groupBy("edition", *stats.TOKEN).agg(F.sum("rows").alias("rows")).where("rows > 0 OR m = -1")
        whole.write.partitionBy("edition").parquet(f"{staging}/tokens")
        written = self.spark.read.schema(TOKENS).parquet(f"{staging}/tokens")
        stats.measures_of_tokens(written, ["edition"]).coalesce(1).write.parquet(f"{staging}/figures")
        self.spark.createDataFrame([(versions,)], "versions map<string, string>").write.parquet(f"{staging}/counted")
        fs, made = filesystem(self.spark, staging)
        _, final = filesystem(self.spark, f"{self.root}/{stamp}")
        if not fs.rename(made, final):
            raise OSError(f"could not store {final}")
