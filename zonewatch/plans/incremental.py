"""Jobs of the daily incremental update: high-water mark, append, upsert,
change classification and late-arrival measurement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incremental as I
from ..operators import panel as P
from ..operators import watchlist as W
from ..session import work_dir
from ..sources.sinks import is_published, publish_and_read, publish_together, read_published
from .context import Landing
from .serving import build_snapshot, latest_risk

# Update cut: lines received from this instant on form the update.
CUT = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)

LOG_COLUMNS = ["run_day", "last_date", "n_new", "n_changed", "n_unchanged", "n_zones", "n_keys"]


def split_at(land: Landing, cut: dt.datetime = CUT):
    ts = F.lit(cut).cast("timestamp")
    parsed = land.sitrep
    return parsed.filter(F.col("received_at") < ts), parsed.filter(F.col("received_at") >= ts)


def sitrep_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update lines dated after the history's latest report day."""
    history, update = split_at(Landing(spark, data_dir))
    return I.new_records(history, update)


def sitrep_append_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History plus new records, whole-row duplicates dropped; written to ``out_dir``."""
    history, update = split_at(Landing(spark, data_dir))
    return publish_and_read(I.append_history(history, I.new_records(history, update)),
                            out_dir or work_dir(spark, "history"), "history")


def merge_into_stored(lines: DataFrame, state_dir: str) -> DataFrame:
    """Merge parsed lines into the long panel stored in ``state_dir`` and return its new state.

    The first merge creates the table.  Lines that were merged before change nothing.
    """
    spark = lines.sparkSession
    merged = I.winners(lines)
    if is_published(spark, state_dir):
        merged = I.merge(read_published(spark, state_dir, "long_panel"), lines)
    return publish_and_read(merged, state_dir, "long_panel")


def sitrep_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored long panel after merging the history, then the update (latest-wins)."""
    state_dir = state_dir or work_dir(spark, "long-panel")
    history, update = split_at(Landing(spark, data_dir))
    merge_into_stored(history, state_dir)
    return I.values(merge_into_stored(update, state_dir))


def sitrep_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed or unchanged status of every key the update touches."""
    history, update = split_at(Landing(spark, data_dir))
    return I.classify_changes(I.winners(history), update)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch, lines arriving for days already passed."""
    return I.late_arrivals(Landing(spark, data_dir).sitrep)


def incremental_update(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the arrival days that ``state_dir`` does not hold yet, and log what each day changed.

    Publishes a new version of these tables together: the long panel, the log with
    one row per arrival day, the quarantine of undated lines, the risk predictions
    and the served snapshot.  The last logged day is merged and logged again, since
    more of its lines may have arrived after that run; ``panel_before_last_day``
    keeps the panel that its log row is worked out from.
    """
    state_dir = state_dir or work_dir(spark, "daily-update")
    land = Landing(spark, data_dir)
    arrived = land.sitrep_lines.select(I.arrival_day().alias("run_day")).filter("run_day is not null").distinct()
    lines = land.sitrep.filter(F.col("received_at").isNotNull())
    state = log = quarantine = None
    if is_published(spark, state_dir):
        log, quarantine = (read_published(spark, state_dir, t) for t in ("update_log", "quarantine"))
        last = F.lit(log.agg(F.max("run_day")).first()[0])
        arrived, lines = arrived.filter(F.col("run_day") >= last), lines.filter(I.arrival_day() >= last)
        if arrived.isEmpty():
            return log.select(*LOG_COLUMNS)
        if arrived.filter(F.col("run_day") == last).isEmpty():  # its lines have left the landing table
            state = read_published(spark, state_dir, "long_panel")
        else:
            state, log = read_published(spark, state_dir, "panel_before_last_day"), log.filter(F.col("run_day") < last)
    newest = F.lit(arrived.agg(F.max("run_day")).first()[0])
    changes = I.daily_changes(state, lines, arrived).select(*LOG_COLUMNS)
    undated = P.undated_rows(lines)
    earlier = lines.filter(I.arrival_day() < newest)
    before = I.winners(earlier) if state is None else I.merge(state, earlier)
    # Predictions and snapshot read the panel several times, so it is merged once.
    merged = I.merge(before, lines.filter(I.arrival_day() == newest)).persist()
    land.panel = I.panel_from_state(merged)
    risk = latest_risk(land, work_dir(spark, "risk-models")).persist()
    publish_together({
        "long_panel": merged,
        "panel_before_last_day": before,
        "update_log": changes if log is None else log.unionByName(changes),
        "quarantine": undated if quarantine is None else quarantine.unionByName(undated).dropDuplicates(["path", "line_no"]),
        "risk_predictions": risk,
        "zone_snapshot": build_snapshot(land, risk).select(*W.SNAPSHOT_COLUMNS),
    }, state_dir)
    merged.unpersist()
    risk.unpersist()
    return read_published(spark, state_dir, "update_log").select(*LOG_COLUMNS)
