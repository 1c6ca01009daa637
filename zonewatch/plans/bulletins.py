"""Jobs over outbreak bulletins: counts, ratios, flags, zones and briefings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bulletin as B
from ..operators.gazetteer import gazetteer_match as match_zones
from ..operators.panel import zone_day_rows
from ..session import work_dir
from ..sources.sinks import publish_and_read
from .context import Landing

PLACEHOLDER_SOURCE = "none"
PLACEHOLDER_SUMMARY = "No bulletin found. Add a bulletin to enable the briefing."

BRIEFING_COLUMNS = ["bulletin_id", "source", "summary", "total_cases", "total_deaths", "case_fatality_ratio",
                    "affected_zones", "severity_flags", "cross_border_mentions"]


def counts(bulletins: DataFrame) -> DataFrame:
    return bulletins.select(
        "bulletin_id",
        B.headline_count(F.col("text"), B.CASES_PHRASE).alias("total_cases"),
        B.headline_count(F.col("text"), B.DEATHS_PHRASE).alias("total_deaths"))


def flags(bulletins: DataFrame) -> DataFrame:
    return bulletins.select(
        "bulletin_id",
        B.lexicon_flags(F.col("text"), B.SEVERITY_TERMS).alias("severity_flags"),
        B.lexicon_flags(F.col("text"), B.BORDER_TERMS).alias("cross_border_mentions"))


def briefing(bulletins: DataFrame, known_zones: DataFrame) -> DataFrame:
    """Every bulletin's structured briefing (one narrow pass + the gazetteer)."""
    base = bulletins.select(
        "bulletin_id", "file_name",
        B.headline_count(F.col("text"), B.CASES_PHRASE).alias("total_cases"),
        B.headline_count(F.col("text"), B.DEATHS_PHRASE).alias("total_deaths"),
        B.lexicon_flags(F.col("text"), B.SEVERITY_TERMS).alias("severity_flags"),
        B.lexicon_flags(F.col("text"), B.BORDER_TERMS).alias("cross_border_mentions"))
    base = base.withColumn("case_fatality_ratio", B.fatality_ratio(F.col("total_cases"), F.col("total_deaths")))
    zones = match_zones(bulletins, known_zones)
    out = base.join(zones, "bulletin_id", "left").withColumn(
        "affected_zones", F.coalesce("affected_zones", F.array().cast("array<string>")))
    out = out.withColumn("source", F.regexp_replace("file_name", r"\.txt$", ""))
    out = out.withColumn("summary", B.summary_sentence(
        F.col("source"), F.col("total_cases"), F.col("total_deaths"), F.col("case_fatality_ratio"),
        F.col("affected_zones"), F.col("cross_border_mentions")))
    return out.select(*BRIEFING_COLUMNS, "file_name")


def _known_zones(land: Landing) -> DataFrame:
    """The panel's zones, without its values."""
    return zone_day_rows(land.sitrep).select("zone").distinct()


def bulletin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline confirmed-case and death counts of each bulletin."""
    return counts(Landing(spark, data_dir).table("bulletins"))


def bulletin_fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-fatality ratio stated by each bulletin's headline counts."""
    c = bulletin_counts(spark, data_dir)
    return c.select("bulletin_id", B.fatality_ratio(F.col("total_cases"), F.col("total_deaths"))
                    .alias("case_fatality_ratio"))


def bulletin_lexicon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and cross-border terms each bulletin mentions."""
    return flags(Landing(spark, data_dir).table("bulletins"))


def gazetteer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known health zones named in each bulletin."""
    land = Landing(spark, data_dir)
    return match_zones(land.table("bulletins"), _known_zones(land))


def bulletin_summary_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sentence briefing of each bulletin."""
    land = Landing(spark, data_dir)
    return briefing(land.table("bulletins"), _known_zones(land)).select("bulletin_id", "source", "summary")


def bulletin_briefing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Structured briefing of every bulletin, written to ``out_dir``."""
    land = Landing(spark, data_dir)
    found = briefing(land.table("bulletins"), _known_zones(land)).select(*BRIEFING_COLUMNS)
    return publish_and_read(found, out_dir or work_dir(spark, "briefings"), "bulletin_briefing")


def latest(briefings: DataFrame) -> DataFrame:
    """The briefing with the largest file name, or the placeholder row."""
    spark = briefings.sparkSession
    cols = BRIEFING_COLUMNS[1:]
    placeholder = spark.createDataFrame(
        [(PLACEHOLDER_SOURCE, PLACEHOLDER_SUMMARY, None, None, None, [], [], [], 1, "")],
        "source string, summary string, total_cases bigint, total_deaths bigint, case_fatality_ratio double, "
        "affected_zones array<string>, severity_flags array<string>, cross_border_mentions array<string>, "
        "_p int, file_name string")
    real = briefings.select(*cols, F.lit(0).alias("_p"), "file_name")
    both = real.unionByName(placeholder)
    return both.orderBy(F.col("_p").asc(), F.col("file_name").desc()).limit(1).select(*cols)


def latest_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Briefing of the latest bulletin, or a placeholder when there is none."""
    land = Landing(spark, data_dir)
    newest = land.table("bulletins").orderBy(F.col("file_name").desc()).limit(1)
    return latest(briefing(newest, _known_zones(land)))
