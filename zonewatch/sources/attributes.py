"""Readers for zone attributes: mobility, population, travel-time matrices,
spelling aliases and boundary features.

All of them read field arrays of landed CSV lines.  Positional data (matrix
columns named by row order) is resolved with joins at line granularity, and
only then exploded into cells, so no file is ever gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_decimal, parse_number
from ..functions.text import clean_field, file_name, fold_zone, trim_junk

# Header words of a zone column in attribute files.
ZONE_HEADER_WORDS = ["nom", "zone_de_sante", "zone_sante", "zone"]

# The nine bare mobility measures, in table column order.
MOBILITY_MEASURES = [
    "ituri_subscriber_days_followup_20260608", "ituri_subscriber_days_prior_20260503",
    "nk_subscriber_days_followup_20260608", "nk_subscriber_days_prior_20260503",
    "outflow_20260430", "outflow_20260507", "outflow_20260514", "outflow_20260521",
    "outflow_20260524",
]

MOBILITY_PREFIX = "flowminder_short_trips__"
STATIC_SUFFIX = "__static"
MATRIX_SUFFIX = "__static.matrix"


def _stem(path: Column) -> Column:
    return F.regexp_replace(file_name(path), r"\.csv$", "")


def _region(path: Column, family: str) -> Column:
    return F.regexp_extract(path, rf"(?:^|/){family}/([^/]+)/", 1)


# --------------------------------------------------------------------------- mobility

def mobility_values(lines: DataFrame) -> DataFrame:
    """Long mobility values from bare and ``__static`` files (matrix files
    excluded): region, metric (file stem), zone (spelling kept), value.  A
    zone repeated in one file keeps its later line."""
    stem = _stem(F.col("path"))
    first = clean_field(F.element_at("fields", 1))
    rows = (lines.withColumn("metric", stem)
            .filter(~F.col("metric").endswith(MATRIX_SUFFIX))
            .filter(F.size("fields") >= 2)
            .filter(~F.lower(first).isin(ZONE_HEADER_WORDS))
            .select(_region(F.col("path"), "mobility").alias("region"), "metric",
                    first.alias("zone"),
                    parse_decimal(F.element_at("fields", 2)).alias("value"), "line_no"))
    return (rows.groupBy("region", "metric", "zone")
            .agg(F.max_by("value", "line_no").alias("value")))


def mobility_twin_report(values: DataFrame) -> DataFrame:
    """Agreement of each bare file with its ``__static`` twin, per region and
    measure: n_both, n_disagree, ok."""
    static = (values.filter(F.col("metric").endswith(STATIC_SUFFIX))
              .select("region", F.expr(f"left(metric, length(metric) - {len(STATIC_SUFFIX)})").alias("measure"),
                      "zone", F.col("value").alias("b")))
    bare = values.filter(~F.col("metric").endswith(STATIC_SUFFIX)).select(
        "region", F.col("metric").alias("measure"), "zone", F.col("value").alias("a"))
    pairs = (static.select("region", "measure").distinct()
             .join(bare.select("region", "measure").distinct(), ["region", "measure"]))
    both = (bare.join(static, ["region", "measure", "zone"])
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    agree = F.abs(F.col("a") - F.col("b")) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(F.col("b"))
    stats = both.groupBy("region", "measure").agg(
        F.count(F.lit(1)).alias("n_both"), F.count_if(~agree).alias("n_disagree"))
    return (pairs.join(stats, ["region", "measure"], "left")
            .select("region", "measure",
                    F.coalesce("n_both", F.lit(0)).cast("bigint").alias("n_both"),
                    F.coalesce("n_disagree", F.lit(0)).cast("bigint").alias("n_disagree"))
            .withColumn("ok", F.col("n_disagree") == 0))


def assert_twins_agree(report: DataFrame) -> None:
    bad = report.filter(~F.col("ok")).limit(5).collect()
    if bad:
        raise ValueError("mobility files disagree with their __static twins: "
                         + ", ".join(f"{r['region']}/{r['measure']} ({r['n_disagree']})" for r in bad))


def mobility_table(values: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per zone of any bare file; one ``mob_<measure>`` column per
    measure.  Across regions the non-null value of the largest region wins."""
    measures = measures or MOBILITY_MEASURES
    bare = (values.filter(~F.col("metric").endswith(STATIC_SUFFIX))
            .withColumn("measure", F.regexp_replace("metric", f"^{MOBILITY_PREFIX}", "")))
    aggs = [F.max(F.when((F.col("measure") == m) & F.col("value").isNotNull(),
                         F.struct("region", "value"))).getField("value").alias(f"mob_{m}")
            for m in measures]
    return bare.groupBy("zone").agg(*aggs)


def _from(column: str, first: int):
    """The array's elements from position ``first`` on."""
    return F.slice(column, F.lit(first), F.greatest(F.size(column) - (first - 1), F.lit(0)))


def mobility_matrix_edges(lines: DataFrame) -> DataFrame:
    """Origin-destination values of ``__static.matrix`` files."""
    mx = (lines.withColumn("stem", _stem(F.col("path")))
          .filter(F.col("stem").endswith(MATRIX_SUFFIX)))
    headers = mx.filter(F.col("line_no") == 1).select(
        "path", F.transform(F.col("fields"), lambda x: clean_field(x)).alias("header"))
    body = mx.filter(F.col("line_no") > 1)
    joined = body.join(headers, "path")
    cells = joined.select(
        _region(F.col("path"), "mobility").alias("region"),
        F.expr(f"left(stem, length(stem) - {len(MATRIX_SUFFIX)})").alias("measure"),
        clean_field(F.element_at("fields", 1)).alias("origin"),
        "header",
        F.posexplode(_from("fields", 2)).alias("i", "raw"),
    )
    return cells.select(
        "region", "measure", "origin",
        F.try_element_at("header", F.col("i") + 2).alias("destination"),
        parse_decimal(F.col("raw")).alias("value"),
    ).filter(F.col("destination").isNotNull())


# --------------------------------------------------------------------------- population

POPULATION_FILES = {"worldpop__pop_count": "pop_count", "worldpop__pop_density": "pop_density"}


def population_values(lines: DataFrame) -> DataFrame:
    """(stem, zone, value) of the population files; headers and dates dropped."""
    stem = _stem(F.col("path"))
    first = clean_field(F.element_at("fields", 1))
    n = F.size("fields")
    header = (F.col("line_no") == 1) & F.lower(first).isin("province", "nom")
    return (lines.withColumn("stem", stem)
            .filter(F.col("stem").isin(list(POPULATION_FILES)))
            .filter(n.isin(2, 3) & ~header)
            .select("stem",
                    fold_zone(F.element_at("fields", 1), drop_phrase=False).alias("zone"),
                    parse_number(F.element_at("fields", n)).alias("value")))


def population_table(lines: DataFrame) -> DataFrame:
    """One row per zone of either population file: pop_count, pop_density
    (largest value when a file repeats a zone)."""
    vals = population_values(lines).filter(F.col("zone").isNotNull())
    return vals.groupBy("zone").agg(*[
        F.max(F.when(F.col("stem") == s, F.col("value"))).alias(name)
        for s, name in POPULATION_FILES.items()])


# --------------------------------------------------------------------------- travel matrices

def alias_map(aliases: DataFrame) -> DataFrame:
    """observed_name -> canonical_nom; the later line of a path wins, and the
    larger path wins across files."""
    return (aliases.groupBy("observed_name")
            .agg(F.max_by("canonical_nom", F.struct("path", "line_no")).alias("canonical_nom")))


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace ``column`` by its canonical name (one hop; unmatched unchanged)."""
    m = aliases.select(F.col("observed_name").alias("_obs"), F.col("canonical_nom").alias("_canon"))
    return (df.join(m, F.col(column) == F.col("_obs"), "left")
            .withColumn(column, F.coalesce("_canon", F.col(column))).drop("_obs", "_canon"))


def matrix_rows(lines: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """(path, k, origin, minutes): data line k of each matrix, its zone alias-resolved."""
    rows = lines.filter(F.col("line_no") >= 2).select(
        "path", (F.col("line_no") - 2).alias("k"), clean_field(F.element_at("fields", 2)).alias("origin"),
        F.transform(_from("fields", 3), parse_number).alias("minutes"))
    return rows if aliases is None else apply_aliases(rows, "origin", aliases)


def matrix_columns(rows: DataFrame) -> DataFrame:
    """(path, cols): the zones of each matrix's columns, in order.

    Column i belongs to the zone of row i.  Columns beyond the longest row are
    left out, and the matrix width bounds the array.
    """
    names = F.transform(F.sort_array(F.collect_list(F.struct("k", "origin"))), lambda x: x.getField("origin"))
    return (rows.groupBy("path").agg(names.alias("cols"), F.max(F.size("minutes")).alias("width"))
            .select("path", F.slice("cols", F.lit(1), F.col("width")).alias("cols")))


def travel_cells(lines: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """(path, k, i, origin, destination, minutes) for every matrix cell, names alias-resolved."""
    rows = matrix_rows(lines, aliases)
    cells = rows.join(matrix_columns(rows), "path").select(
        "path", "k", "origin", "cols", F.posexplode("minutes").alias("i", "minutes"))
    return cells.select("path", "k", "i", "origin", F.get("cols", F.col("i")).alias("destination"),
                        "minutes").filter(F.col("destination").isNotNull())


def travel_edges(lines: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """(origin, destination, minutes): the smallest non-null minutes over all
    matrices giving the pair (NULL when every one is blank)."""
    return (travel_cells(lines, aliases).groupBy("origin", "destination")
            .agg(F.min("minutes").alias("minutes")))


def diagonal_report(lines: DataFrame) -> DataFrame:
    """Per matrix: n_zones data lines, n_bad whose positional diagonal is not
    exactly 0, ok."""
    body = lines.filter(F.col("line_no") >= 2).select(
        "path", (F.col("line_no") - 2).alias("k"), "fields")
    diag = parse_decimal(F.try_element_at(F.col("fields"), (F.col("k") + 3).cast("int")))
    good = F.coalesce(diag == 0.0, F.lit(False))
    return (body.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_zones"), F.count_if(~good).alias("n_bad"))
            .withColumn("ok", F.col("n_bad") == 0))


def assert_diagonals_zero(report: DataFrame) -> None:
    bad = report.filter(~F.col("ok")).limit(5).collect()
    if bad:
        raise ValueError("travel matrices with a non-zero diagonal: "
                         + ", ".join(f"{r['path']} ({r['n_bad']})" for r in bad))


def epicenter_minutes(edges: DataFrame, epicenter: str) -> DataFrame:
    """(zone, travel_time_to_epicenter) for every origin with an edge to the
    epicentre; the epicentre itself gets 0."""
    target = trim_junk(F.lit(epicenter))
    to_epi = edges.filter(trim_junk(F.col("destination")) == target)
    return to_epi.select(
        F.col("origin").alias("zone"),
        F.when(trim_junk(F.col("origin")) == target, F.lit(0.0))
        .otherwise(F.col("minutes")).alias("travel_time_to_epicenter"))


# --------------------------------------------------------------------------- boundaries

def boundary_features(boundaries: DataFrame) -> DataFrame:
    return boundaries.select(
        "feature_id", F.col("properties.zone").alias("zone"), F.col("properties.province").alias("province"),
        F.col("properties.borders_rwanda").alias("borders_rwanda"), "geometry")
