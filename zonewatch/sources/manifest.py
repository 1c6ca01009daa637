"""Landing-zone manifest: one row per landed file with its line count, copy
count and a SHA-256 digest of its content, plus missing required families.

The digest is sequential by nature, so each file's lines are hashed in
order inside one task: rows are hash-partitioned by path and sorted within
partitions, and a streaming hash runs over the Arrow batches, so no file is
ever gathered into a single row or held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import file_name

# Stem patterns every landing must contain at least once (case ignored).
REQUIRED_PATTERNS = ["insp_sitrep__*", "flowminder_short_trips__*", "worldpop__*", "travel_time_matrix"]


def line_text(df: DataFrame) -> DataFrame:
    """(path, line_no, text): a line's fields joined by commas, NULL as empty."""
    if "fields" in df.columns:
        text = F.array_join(F.transform("fields", lambda x: F.coalesce(x, F.lit(""))), ",")
    else:
        text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in ("zone_raw", "date_raw", "value_raw")])
    return df.select("path", "line_no", text.alias("text"))


def manifest(tables: dict[str, DataFrame]) -> DataFrame:
    from ..session import ship_package

    lines = None
    for family, df in tables.items():
        part = line_text(df).withColumn("family", F.lit(family))
        lines = part if lines is None else lines.unionByName(part)
    spark = lines.sparkSession
    ship_package(spark)
    ordered = lines.repartition("path").sortWithinPartitions("path", "line_no")

    def digest(batches):
        import hashlib

        import pandas as pd

        out, cur = [], None
        h = n_lines = n_copies = last = family = None

        def flush():
            out.append((family, cur, n_lines, n_copies, h.hexdigest()))

        for pdf in batches:
            for fam, path, line_no, text in zip(pdf["family"], pdf["path"], pdf["line_no"], pdf["text"]):
                if path != cur:
                    if cur is not None:
                        flush()
                    cur, family, h, n_lines, n_copies, last = path, fam, hashlib.sha256(), 0, 0, None
                if line_no == 1:
                    n_copies += 1
                if line_no == last:
                    continue
                if last is not None:
                    h.update(b"\n")
                h.update((text or "").encode("utf-8"))
                n_lines += 1
                last = line_no
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["family", "path", "n_lines", "n_copies", "digest"])
                out.clear()
        if cur is not None:
            flush()
        if out:
            yield pd.DataFrame(out, columns=["family", "path", "n_lines", "n_copies", "digest"])

    return ordered.mapInPandas(digest, "family string, path string, n_lines bigint, n_copies bigint, digest string")


def missing_patterns(tables: dict[str, DataFrame]) -> DataFrame:
    """Required stem patterns with no matching landed file."""
    paths = None
    for df in tables.values():
        p = df.select("path").distinct()
        paths = p if paths is None else paths.unionByName(p)
    stems = paths.select(F.lower(F.regexp_replace(file_name(F.col("path")), r"\.csv$", "")).alias("stem")).distinct()
    spark = stems.sparkSession
    pats = spark.createDataFrame([(p,) for p in REQUIRED_PATTERNS], "pattern string")
    hits = pats.join(stems, F.expr("stem LIKE replace(replace(lower(pattern), '_', '~_'), '*', '%') ESCAPE '~'")).select("pattern").distinct()
    return pats.join(hits, "pattern", "left_anti")
