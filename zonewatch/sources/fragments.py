"""Parsers for situation-report and response-indicator fragment lines.

A landed fragment is one CSV file per metric; the landing tables keep it one
row per line.  Parsing is a single narrow projection over the lines plus one
small anti join that removes files rejected for their header, so it streams
through executors without grouping whole files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_count, parse_report_day
from ..functions.text import BOM, clean_field, drop_bom, file_name, fold_zone

# The 31 situation-report metrics, in panel column order: 24 zone metrics,
# then the 7 national ones.
SITREP_METRICS = [
    "cumulative_confirmed_cases", "cumulative_confirmed_deaths", "cumulative_contacts_isolated",
    "cumulative_contacts_traced", "cumulative_suspected_cases", "cumulative_suspected_deaths",
    "new_confirmed_cases", "new_contacts_isolated", "new_contacts_listed", "new_hosp_admissions",
    "new_hosp_detainees", "new_hosp_other", "new_suspected_cases", "new_suspected_deaths",
    "total_poe_hand_washing", "total_poe_passed", "total_poe_refused_hand_washing",
    "total_poe_refused_screening", "total_poe_sanitised", "total_poe_screened",
    "contacts_seen", "hosp_escaped", "hospitalised", "in_bed_previous_day",
    "national_cumulative_confirmed_cases", "national_cumulative_confirmed_deaths",
    "national_cumulative_recovered_cases", "national_cumulative_suspected_cases",
    "national_cumulative_suspected_deaths", "national_suspected_cases_in_isolation",
    "national_suspected_cases_under_investigation",
]

# The 10 public-health-response indicators, in panel column order.
RESPONSE_INDICATORS = [
    "coordination", "community_engagement", "surveillance", "case_management",
    "infection_prevention", "safe_burials", "laboratory", "case_status",
    "vaccination_teams", "psychosocial_support",
]

# Header words: zone field and date field of a header line.
SITREP_HEADER_ZONE = ["nom"]
SITREP_HEADER_DATE = ["date"]
RESPONSE_HEADER_ZONE = ["nom", "zone_de_sante", "zone_sante", "zone"]
RESPONSE_HEADER_DATE = ["date", "jour"]

SITREP_COLUMNS = ["path", "line_no", "metric", "zone", "date", "value", "received_at", "batch_id"]
RESPONSE_COLUMNS = ["path", "line_no", "indicator", "zone", "date", "value", "received_at"]


def _header_flags(zone_words: list[str], date_words: list[str]) -> tuple[Column, Column]:
    """(header_like, header_exact) for a line: line 1 whose zone and date
    fields, BOM and blanks removed, are header words ignoring case / exactly."""
    z = clean_field(F.col("zone_raw"))
    d = clean_field(F.col("date_raw"))
    first = F.col("line_no") == 1
    like = first & F.lower(z).isin(zone_words) & F.lower(d).isin(date_words)
    exact = like & z.isin(zone_words) & d.isin(date_words)
    return F.coalesce(like, F.lit(False)), F.coalesce(exact, F.lit(False))


def _data_lines(lines: DataFrame, zone_words: list[str], date_words: list[str]) -> DataFrame:
    """Lines below the headers of accepted files.

    Only first lines can reject a file, so the second scan reads those alone.
    """
    like, exact = _header_flags(zone_words, date_words)
    rejected = lines.filter((F.col("line_no") == 1) & like & ~exact).select("path").distinct()
    return lines.filter(~like).join(F.broadcast(rejected), "path", "left_anti")  # a few file names, so no line moves


def sitrep_metric(path: Column) -> Column:
    """Metric of a sitrep file: the second ``__`` token of the file stem."""
    name = file_name(path)
    stem = F.when(name.endswith(".csv"), F.left(name, F.length(name) - 4)).otherwise(name)
    # A name without a second token is an error.
    return F.when(name.contains("__"), F.split_part(stem, F.lit("__"), F.lit(2))).otherwise(F.element_at(F.split(stem, "__"), 2))


def response_indicator(path: Column) -> Column:
    """Indicator of a response file: the stem without its family prefix."""
    stem = F.regexp_replace(file_name(path), r"\.csv$", "")
    return F.regexp_replace(stem, r"^public_health_response__", "")


def parse_sitrep(lines: DataFrame) -> DataFrame:
    """Typed long rows of every data line of an accepted sitrep file.

    Columns: path, line_no, metric, zone, date, value, received_at, batch_id,
    date_raw.  Copies of a line are kept; callers that need one row per line
    de-duplicate, while latest-wins aggregations need not.
    """
    return _data_lines(lines, SITREP_HEADER_ZONE, SITREP_HEADER_DATE).select(
        "path", "line_no", sitrep_metric(F.col("path")).alias("metric"),
        fold_zone(F.col("zone_raw")).alias("zone"),
        parse_report_day(F.col("date_raw")).alias("date"),
        parse_count(F.col("value_raw")).alias("value"),
        "received_at", "batch_id", "date_raw",
    )


def parse_response(lines: DataFrame) -> DataFrame:
    """Typed long rows of every data line of an accepted response file, the
    value kept as trimmed text."""
    return _data_lines(lines, RESPONSE_HEADER_ZONE, RESPONSE_HEADER_DATE).select(
        "path", "line_no", response_indicator(F.col("path")).alias("indicator"),
        fold_zone(F.col("zone_raw")).alias("zone"),
        parse_report_day(F.col("date_raw")).alias("date"),
        F.trim(F.col("value_raw")).alias("value"),
        "received_at", "batch_id",
    )


def skipped_files(lines: DataFrame, family: str) -> DataFrame:
    """Files a scan rejects because their header is not in lower case.

    Columns: family, path, reason, header, n_lines.  A file that landed twice
    is one row.
    """
    if family == "sitrep":
        zone_words, date_words = SITREP_HEADER_ZONE, SITREP_HEADER_DATE
    else:
        zone_words, date_words = RESPONSE_HEADER_ZONE, RESPONSE_HEADER_DATE
    like, exact = _header_flags(zone_words, date_words)
    header = F.regexp_replace(
        F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in ("zone_raw", "date_raw", "value_raw")]),
        BOM, "")
    heads = (lines.filter(like & ~exact)
             .groupBy("path").agg(F.min(header).alias("header")))
    counts = (lines.join(heads.select("path"), "path", "left_semi")
              .groupBy("path").agg(F.count_distinct("line_no").alias("n_lines")))
    return heads.join(counts, "path").select(
        F.lit(family).alias("family"), "path", F.lit("header_case").alias("reason"), "header", "n_lines")


def accepted_files(lines: DataFrame, family: str) -> DataFrame:
    """Paths a scan keeps (one row per path)."""
    skipped = skipped_files(lines, family).select("path")
    return lines.select("path").distinct().join(skipped, "path", "left_anti")


__all__ = [
    "SITREP_METRICS", "RESPONSE_INDICATORS", "parse_sitrep", "parse_response", "skipped_files",
    "accepted_files", "sitrep_metric", "response_indicator", "drop_bom",
]
