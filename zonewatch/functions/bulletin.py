"""Text rules for outbreak bulletins: headline counts, fatality ratio,
lexicon flags and the one-sentence summary.  All are Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity terms looked for in a bulletin (lower case, matched as substrings).
SEVERITY_TERMS = [
    "public health emergency", "pheic", "cross-border", "no licensed vaccine",
    "no approved treatment", "healthcare worker", "nosocomial", "case fatality",
    "insecurity", "conflict", "displacement", "under-reporting",
]

# Cross-border terms looked for in a bulletin (lower case, matched as substrings).
BORDER_TERMS = ["rwanda", "uganda", "burundi", "goma", "rubavu", "gisenyi", "border"]

CASES_PHRASE = "confirmed cases"
DEATHS_PHRASE = "deaths"

NO_COUNTS = "counts not detected in text"
MAX_ZONES_IN_SUMMARY = 8


def headline_count(text: Column, phrase: str) -> Column:
    """The count written just before ``phrase`` (case ignored).

    The leftmost run of digits, commas and white space followed by white
    space and the phrase is taken, up to the last white space before the
    phrase; commas and spaces are removed and other white space trimmed.
    Only digits left gives the number, anything else (or no run) NULL.
    """
    run = F.regexp_extract(text, rf"(?i)([\d,\s]+)\s+{phrase}", 1)
    digits = F.regexp_replace(F.regexp_replace(run, "[, ]", ""), r"^\s+|\s+$", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def fatality_ratio(cases: Column, deaths: Column) -> Column:
    """Percent of deaths over cases to one decimal; NULL unless both counts
    are non-null and non-zero."""
    ok = cases.isNotNull() & deaths.isNotNull() & (cases != 0) & (deaths != 0)
    return F.when(ok, F.round(100.0 * deaths.cast("double") / cases.cast("double"), 1))


def lexicon_flags(text: Column, terms: list[str]) -> Column:
    """Sorted distinct terms occurring in the lower-cased text."""
    lowered = F.lower(text)
    found = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(lowered, t))
    return F.array_sort(F.array_distinct(found))


def summary_sentence(source: Column, cases: Column, deaths: Column, cfr: Column,
                     zones: Column, borders: Column) -> Column:
    """``Latest bulletin (<source>) reports <head>.`` with named zones (first
    eight) and a cross-border note when flagged."""
    parts = F.concat_ws(
        "; ",
        F.when(cases.isNotNull(), F.concat(F.format_number(cases, 0), F.lit(" confirmed cases"))),
        F.when(deaths.isNotNull(), F.concat(F.format_number(deaths, 0), F.lit(" deaths"))),
        F.when(cfr.isNotNull(), F.concat(F.lit("case-fatality ratio "), F.format_string("%.1f", cfr), F.lit("%"))),
    )
    head = F.when(parts == "", F.lit(NO_COUNTS)).otherwise(parts)
    zones_part = F.when(F.size(zones) > 0, F.concat(
        F.lit(" Zones named: "), F.array_join(F.slice(zones, 1, MAX_ZONES_IN_SUMMARY), ", "), F.lit(".")))
    border_part = F.when(F.size(borders) > 0, F.lit(" Cross-border risk flagged."))
    return F.concat(F.lit("Latest bulletin ("), source, F.lit(") reports "), head, F.lit("."),
                    F.coalesce(zones_part, F.lit("")), F.coalesce(border_part, F.lit("")))
