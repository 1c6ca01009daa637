"""Inputs at the edge of the rules: ties in rounding, wildcards, empty tables, long rows, first deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from zonewatch.functions.bulletin import fatality_ratio
from zonewatch.operators.profile import correlation_pairs
from zonewatch.plans.incremental import CUT
from zonewatch.sources import attributes
from zonewatch.sources.landing import SCHEMAS
from zonewatch.sources.manifest import REQUIRED_PATTERNS, missing_patterns
from zonewatch.sources.sinks import publish_together, read_published
from zonewatch.streaming.refresh import SitrepRefresh


def test_fatality_ratio_multiplies_first(spark):
    row = spark.createDataFrame([(80, 23)], "cases long, deaths long").select(fatality_ratio(F.col("cases"), F.col("deaths"))).first()
    assert row[0] == 28.8


def test_underscores_of_file_patterns_are_literal(spark):
    files = spark.createDataFrame([("travel/r/travelXtimeXmatrix.csv",)], "path string")
    assert {r["pattern"] for r in missing_patterns({"travel": files}).collect()} == set(REQUIRED_PATTERNS)


def test_update_cut_is_an_instant(spark):
    assert spark.range(1).select(F.unix_seconds(F.lit(CUT).cast("timestamp"))).first()[0] == dt.datetime(
        2026, 6, 15, tzinfo=dt.timezone.utc).timestamp()


def test_empty_table_has_all_correlation_pairs(spark):
    rows = correlation_pairs(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert sorted((r["col_a"], r["col_b"], r["n"], r["r"]) for r in rows) == [
        (x, y, 0, None) for x in "ab" for y in "ab"]


def test_matrix_rows_longer_than_their_header(spark):
    path = "mobility/r/flowminder_short_trips__flow__static.matrix.csv"
    lines = spark.createDataFrame([(path, 1, ["nom", "Lumo"]), (path, 2, ["Orvi", "3", "4", "5"])], SCHEMAS["mobility_lines"])
    assert [(r["origin"], r["destination"], r["value"]) for r in attributes.mobility_matrix_edges(lines).collect()] == [("Orvi", "Lumo", 3.0)]


def test_second_publication_replaces_the_first(spark, tmp_path):
    for value in (1, 2):
        publish_together({"numbers": spark.createDataFrame([(value,)], "n int")}, str(tmp_path))
    assert [r["n"] for r in read_published(spark, str(tmp_path), "numbers").collect()] == [2]


def test_stream_starts_with_a_delivery_too_short_for_growth(spark, tmp_path):
    # Made-up reports, one landing file per arrival day.
    for day in (1, 2, 3):
        when = dt.datetime(2026, 6, day, 12)
        row = (day, f"landing/{day}/r/insp_sitrep__cumulative_confirmed_cases.csv", 1, "Lumo", f"2026-06-0{day}", str(10 * day), when)
        spark.createDataFrame([row], SCHEMAS["sitrep_lines"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        refresh = SitrepRefresh(spark, str(tmp_path / "in"), str(tmp_path / "state"), max_files=1)
        refresh.run()  # stopped and started again between deliveries
        assert sorted(r["cumulative_confirmed_cases"] for r in refresh.panel().collect()) == [10.0 * d for d in range(1, day + 1)]
        refresh.growth().collect()
