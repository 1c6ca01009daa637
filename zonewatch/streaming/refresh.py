"""Streaming refreshes: report archive, panel, growth ratio, snapshot and bulletin briefings.

The panel's state is the long latest-wins state of
:mod:`zonewatch.operators.incremental`, in parts by a hash of the zone.  A batch
merges its lines into the parts of the zones it touches, works out their panel
rows and growth ratios anew, and publishes all of them as one version.  Batches
that were published before a restart are passed over when they come again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incremental as I
from ..operators import panel as P
from ..operators import series as S
from ..operators import watchlist as W
from ..plans.bulletins import BRIEFING_COLUMNS, briefing
from ..plans.context import Landing
from ..plans.serving import build_snapshot
from ..sources.fragments import SITREP_METRICS, parse_sitrep
from ..sources.landing import SCHEMAS, read_stream
from ..sources.versions import VersionedTables

STATE_SCHEMA = "zone string, date date, metric string, win struct<received_at: timestamp, path: string, line_no: int, v: double>"
PANEL_SCHEMA = "zone string, date date, " + ", ".join(f"{m} double" for m in SITREP_METRICS)
GROWTH_SCHEMA = "zone string, date date, rt_proxy double"
SNAPSHOT_SCHEMA = ("zone string, province string, borders_rwanda boolean, warning_score double, cumulative_cases int, "
                   "new_cases_last7 int, updated string, next7d_prob double, days_since_first_case int, "
                   "travel_time_min double, population_density double")
PARTS = 64

Parts = dict[str, dict[str, str]]


def part_of(zone: Column, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(zone), F.lit(parts)).cast("int")


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], state_dir: str) -> None:
    """Hand everything landed so far to ``apply``; progress is kept in ``state_dir``."""
    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


class SitrepRefresh:
    """Maintain the panel and the growth ratio from a stream of landed sitrep lines.

    ``on_batch`` may add further tables to each version: it gets the tables, the
    whole new panel, and returns the parts it wrote.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str, max_files: int | None = None,
                 on_batch: Callable[[VersionedTables, DataFrame], Parts] | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_dir = state_dir.rstrip("/")
        self.max_files = max_files
        self.on_batch = on_batch

    def tables(self) -> VersionedTables:
        """The version that is published now; it stays whole while later ones are written."""
        return VersionedTables(self.spark, f"{self.state_dir}/tables")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = self.tables()
        if tables.version is not None and batch_id <= tables.version:
            return
        parsed = parse_sitrep(batch).persist()
        new: Parts = {"quarantine": tables.write("quarantine", P.undated_rows(parsed), str(batch_id))}
        part = part_of(F.col("zone")).alias("_part")
        touched = [str(r["_part"]) for r in P.zone_day_rows(parsed).select(part).distinct().collect()]  # PARTS at most
        if touched:
            state = I.merge(tables.read("state", STATE_SCHEMA, touched), parsed)
            new["state"] = tables.write("state", state.select("*", part))
            panel = I.panel_from_state(tables.read("state", STATE_SCHEMA, written=new["state"]))
            new["panel"] = tables.write("panel", panel.select("*", part))
            growth = S.growth_ratio(tables.read("panel", PANEL_SCHEMA, written=new["panel"]))
            new["growth"] = tables.write("growth", growth.select("*", part))
        parsed.unpersist()
        if self.on_batch is not None and touched:
            whole = tables.read("panel", PANEL_SCHEMA, written=tables.parts.get("panel", {}) | new["panel"])
            new |= self.on_batch(tables, whole)
        tables.publish(batch_id, new)

    def run(self) -> None:
        """Process everything landed so far, in order of arrival, resumably."""
        _run(read_stream(self.spark, self.landing_dir, "sitrep_lines", self.max_files), self.apply, self.state_dir)

    def panel(self) -> DataFrame:
        return self.tables().read("panel", PANEL_SCHEMA)

    def growth(self) -> DataFrame:
        return self.tables().read("growth", GROWTH_SCHEMA)

    def snapshot(self) -> DataFrame:
        """The served snapshot of the published version, if ``snapshot_on_batch`` keeps one."""
        return self.tables().read("snapshot", SNAPSHOT_SCHEMA)


def snapshot_on_batch(data_dir: str) -> Callable[[VersionedTables, DataFrame], Parts]:
    """Add the served snapshot of the new panel to each version; the other landing tables come from ``data_dir``."""
    def add(tables: VersionedTables, panel: DataFrame) -> Parts:
        land = Landing(tables.spark, data_dir)
        land.panel = panel
        return {"snapshot": tables.write("snapshot", build_snapshot(land).select(*W.SNAPSHOT_COLUMNS), "all")}

    return add


class BulletinStream:
    """Keep arriving bulletins, each once, and brief them with the zones known when the result is read."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str, max_files: int | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_dir = state_dir.rstrip("/")
        self.max_files = max_files

    def tables(self) -> VersionedTables:
        return VersionedTables(self.spark, f"{self.state_dir}/tables")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = self.tables()
        if tables.version is None or batch_id > tables.version:
            tables.publish(batch_id, {"bulletins": tables.write("bulletins", batch, str(batch_id))})

    def run(self) -> None:
        _run(read_stream(self.spark, self.landing_dir, "bulletins", self.max_files), self.apply, self.state_dir)

    def briefings(self, known_zones: DataFrame) -> DataFrame:
        bulletins = self.tables().read("bulletins", SCHEMAS["bulletins"]).dropDuplicates(["bulletin_id"])
        return briefing(bulletins, known_zones).select(*BRIEFING_COLUMNS)


def archive_lines(spark: SparkSession, landing_dir: str, out_dir: str, delay: str = "10 days", max_files: int | None = None) -> DataFrame:
    """Append the report lines that have landed since the last run to an archive, and return the archive.

    A file that is delivered again within ``delay`` of its first arrival adds
    nothing.  Only lines of that time are remembered, so the state stays bounded.
    """
    lines = (read_stream(spark, landing_dir, "sitrep_lines", max_files).withWatermark("received_at", delay)
             .dropDuplicatesWithinWatermark(["path", "line_no"]))
    (lines.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True)
     .start(f"{out_dir}/lines").awaitTermination())
    return spark.read.schema(SCHEMAS["sitrep_lines"]).parquet(f"{out_dir}/lines")
