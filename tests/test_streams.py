"""Streams that are fed one delivery at a time, with restarts and repeated files, end equal to the batch results."""

import shutil

import pytest
from pyspark.sql import functions as F

from zonewatch.operators import series as S
from zonewatch.plans.context import Landing
from zonewatch.streaming.refresh import SitrepRefresh, archive_lines


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def land(spark, small_dir):
    return Landing(spark, small_dir)


def deliver(lines, folder, number):
    """One more landed file."""
    lines.coalesce(1).write.parquet(f"{folder}/new-{number}")
    part = next((folder / f"new-{number}").glob("part-*"))
    (folder / "in").mkdir(exist_ok=True)
    shutil.copyfile(part, folder / "in" / f"{number}.parquet")


def test_panel_and_growth_follow_deliveries(spark, land, tmp_path):
    lines = land.sitrep_lines
    cuts = ["2026-01-01", "2026-05-10", "2026-06-20", "2027-01-01"]
    versions = []
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = lines.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        deliver(part, tmp_path, i)
        refresh = SitrepRefresh(spark, str(tmp_path / "in"), str(tmp_path / "state"), max_files=1)
        refresh.run()  # a new start for each delivery
        versions.append(refresh.tables())
    deliver(lines.where("received_at < '2026-05-10'"), tmp_path, 9)  # the first file once more
    refresh.run()
    columns = land.panel.columns
    want = rows(land.panel, columns)
    assert rows(refresh.panel(), columns) == want
    growth = S.growth_ratio(land.panel)
    assert rows(refresh.growth(), growth.columns) == rows(growth, growth.columns)
    old = versions[0].read("panel", land.panel.schema)  # a reader that still follows the first version
    assert old.count() == land.sitrep.where("received_at < '2026-05-10' and zone is not null and date is not null").select("zone", "date").distinct().count()

    refresh.apply(lines.limit(0), refresh.tables().version)  # a batch that was published already comes again
    whole = refresh.tables().parts
    half = refresh.tables()
    half.write("panel", land.panel.limit(3).withColumn("_part", F.lit(1)))  # a crash before publishing
    assert refresh.tables().parts == whole and rows(refresh.panel(), columns) == want


def test_archive_takes_repeated_files_once(spark, land, tmp_path):
    lines = land.sitrep_lines.where("received_at < '2026-05-04'").dropDuplicates(["path", "line_no"]).persist()
    deliver(lines, tmp_path, 0)
    deliver(lines, tmp_path, 1)
    assert archive_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files=1).count() == lines.count()
    deliver(lines.limit(50), tmp_path, 2)  # after a restart
    assert archive_lines(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == lines.count() > 50
