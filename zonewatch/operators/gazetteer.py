"""Gazetteer matching: which known zone names occur inside each text.

Matching is by case-insensitive substring.  A name can only occur where its
first letters do, so the short pieces at all places of a text are joined with
the names' beginnings, and only the names found that way are looked up whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters at the start of a name that are compared first.
BEGINNING = 6


def gazetteer_match(texts: DataFrame, zones: DataFrame, id_col: str = "bulletin_id",
                    text_col: str = "text", out: str = "affected_zones") -> DataFrame:
    """Sorted distinct zones (column ``zone`` of ``zones``) named in each text.

    ``id_col`` must be unique.  Null texts name no zone.
    """
    names = (zones.select("zone").where(F.length("zone") > 0).distinct()
             .withColumn("name", F.lower("zone")).withColumn("start", F.substring("name", 1, BEGINNING))).persist()
    sizes = sorted(r[0] for r in names.select(F.length("start")).distinct().collect())  # BEGINNING at most
    if not sizes:
        return texts.select(id_col, F.array().cast("array<string>").alias(out))
    pieces = [F.regexp_extract_all(F.lower(text_col), F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in sizes]
    places = texts.where(F.col(text_col).isNotNull()).select(id_col, F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("start"))
    # A text has as many places as letters; the names' short beginnings go to the texts, so that few places move.
    places = places.join(F.broadcast(names.select("start").distinct()), "start", "left_semi")
    likely = places.join(names, "start").groupBy(id_col).agg(F.collect_list(F.struct("name", "zone")).alias("_likely"))
    named = F.filter("_likely", lambda n: F.lower(text_col).contains(n["name"]))
    found = F.array_sort(F.transform(named, lambda n: n["zone"]))
    return (texts.select(id_col, text_col).join(likely, id_col, "left")
            .select(id_col, F.coalesce(found, F.array().cast("array<string>")).alias(out)))
