"""Standard cleaning rules: status-word translation, column-name sanitising,
feature trimming and the missingness policy of the training table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_word, sanitize_name_col, title_case_runs

# French status words and their English labels (folded: lower case, no accents).
STATUS_WORDS = {
    "oui": "yes",
    "non": "no",
    "vrai": "true",
    "faux": "false",
    "suspect": "suspected",
    "confirme": "confirmed",
    "decede": "deceased",
}


def status_label(value: Column) -> Column:
    """English label of a status word; other words are folded and put in title case."""
    words = F.create_map(*[F.lit(x) for kv in STATUS_WORDS.items() for x in kv])
    folded = fold_word(value)
    return title_case_runs(F.coalesce(F.try_element_at(words, folded), folded))


def french_columns(rows: DataFrame, names: list[str], group: str = "indicator", value: str = "value") -> DataFrame:
    """Those of the columns ``names`` that hold any French status word."""
    return (rows.filter(F.col(group).isin(names) & fold_word(F.col(value)).isin(list(STATUS_WORDS)))
            .select(group).distinct())


def translate_columns(rows: DataFrame, names: list[str], french: DataFrame | None = None,
                      group: str = "indicator", value: str = "value") -> DataFrame:
    """``rows`` with the values of whole columns translated: those in ``french``, or else
    those of ``names`` that hold any status word."""
    french = french_columns(rows, names, group, value) if french is None else french
    french = french.select(group, F.lit(True).alias("_french"))
    return (rows.join(F.broadcast(french), group, "left")  # a row per name at most
            .withColumn(value, F.when(F.col("_french"), status_label(F.col(value))).otherwise(F.col(value)))
            .drop("_french"))


def translate_status_words(values: DataFrame, group: str = "indicator", value: str = "value") -> DataFrame:
    """Per group (indicator column), translate when any folded value is a
    French status word: fold, map, title-case letter runs.  Other groups keep
    their values.  Adds ``translated`` and ``clean_value``."""
    folded = fold_word(F.col(value))
    flagged = values.withColumn("_is_word", F.coalesce(folded.isin(list(STATUS_WORDS)), F.lit(False)))
    w = Window.partitionBy(group)
    out = flagged.withColumn("translated", F.max("_is_word").over(w))
    return out.withColumn(
        "clean_value",
        F.when(F.col(value).isNull(), F.lit(None))
        .when(F.col("translated"), status_label(F.col(value)))
        .otherwise(F.col(value)),
    ).drop("_is_word")


def sanitize_names(names: DataFrame, column: str = "source_name") -> DataFrame:
    """Adds ``clean_name`` and ``collides`` (another source name maps to it)."""
    out = names.withColumn("clean_name", sanitize_name_col(F.col(column)))
    w = Window.partitionBy("clean_name")
    return out.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


# Columns the feature trim drops as collinear; absence is an error.
COLLINEAR_COLUMNS = [
    "total_poe_hand_washing", "total_poe_passed", "total_poe_sanitised",
    "total_poe_refused_hand_washing", "mob_outflow_20260430", "mob_outflow_20260507",
    "mob_outflow_20260514", "mob_outflow_20260521", "mob_ituri_subscriber_days_prior_20260503",
    "mob_nk_subscriber_days_prior_20260503",
]

# Secondary columns dropped after the target filter when present.
SECONDARY_COLUMNS = ["new_contacts_listed", "cumulative_contacts_traced",
                     "cumulative_confirmed_deaths", "new_suspected_deaths"]


def trim_features(df: DataFrame, listed: list[str] | None = None, prefix: str = "national_") -> DataFrame:
    """Drop the listed collinear columns and every column with ``prefix``."""
    listed = COLLINEAR_COLUMNS if listed is None else listed
    missing = [c for c in listed if c not in df.columns]
    if missing:
        raise ValueError(f"columns to trim are absent: {missing}")
    return df.drop(*listed, *[c for c in df.columns if c.startswith(prefix)])


def sparse_columns(df: DataFrame, threshold: float, protected: list[str]) -> list[str]:
    """Columns whose null share is strictly above ``threshold`` (one probe)."""
    candidates = [c for c in df.columns if c not in protected]
    if not candidates:
        return []
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in candidates]).first()
    n = row["_n"]
    if not n:
        return []
    return [c for c in candidates if row[c] / n > threshold]
