"""Column rules on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from zonewatch.functions.bulletin import BORDER_TERMS, SEVERITY_TERMS, headline_count, lexicon_flags
from zonewatch.functions.parse import parse_count, parse_number, parse_report_day
from zonewatch.functions.text import fold_zone, sanitize_name


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_fold_zone(spark):
    raw = ["\ufeffZone de Santé Bebebi Haut", "KIVALU CENTRE", "[Màbudï Hàut]", '"Konera Nord"', "NA", " na ", "Na",
           "Lubunga (Kasaï-Central)", "BILI (BAS-UELE)", "Nia-Nia", "Nia Nia", "", None, "ZONE DE SANTE goma",
           "Straße", "Œuvre"]
    got = _map(spark, fold_zone, raw)
    assert got == ["Bebebi Haut", "Kivalu Centre", "Mabudi Haut", "Konera Nord", None, "Na", "Na",
                   "Lubunga (Kasai-Central)", "Bili (Bas-Uele)", "Nia-Nia", "Nia Nia", None, None, "Goma",
                   "Strae", "Uvre"]


def test_fold_zone_of_nearly_canonical_names(spark):
    # Made-up names for the test.
    names = {"Goma": "Goma", "Nia-Nia Est": "Nia-Nia Est", "Na": "Na", "NA": None, "Goma\n": "Goma", "Zone De Sante Goma": "Goma",
             "Xzone De Sante Goma": "Xgoma", "Goma est": "Goma Est", "ǅuma Ĳburg ½": "Duma Ijburg 12"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["zone"] for r in df.select("name", fold_zone(F.col("name")).alias("zone")).collect()}
    assert {n: z for n, z in got.items() if n[0] < "\x80"} == {n: z for n, z in names.items() if n[0] < "\x80"}


def test_folded_lines_run_compiled(spark):
    """Java's compiler leaves methods beyond 8000 bytes to the interpreter, many times slower."""
    lines = spark.range(2).select(F.col("id").cast("string").alias("raw"))
    rows = lines.select(fold_zone(F.col("raw")).alias("zone"), parse_count(F.col("raw")).alias("n")).where("zone is not null")
    stages = rows._jdf.queryExecution().debug().codegenToSeq()
    assert all(stages.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(stages.size()))


def test_report_day(spark):
    raw = ["14/05/2026", "2026-06-25]", "'01/07/2026'", " 31/07/2026 ", "1/5/2026", "31/02/2026",
           "2026-13-02", "32/05/2026", "semaine 23", "S21", "--", "n/a", "date", None]
    got = _map(spark, parse_report_day, raw)
    d = dt.date
    assert got == [d(2026, 5, 14), d(2026, 6, 25), d(2026, 7, 1), d(2026, 7, 31), d(2026, 5, 1),
                   None, None, None, None, None, None, None, None, None]


def test_counts(spark):
    raw = ["12", "12.0", " 7 ", "ND", "N/D", "NULL", "NA", "NaN", "", "17-", "value", "-3", None]
    assert _map(spark, parse_count, raw) == [12.0, 12.0, 7.0, None, None, None, None, None, None, None, None,
                                             -3.0, None]
    assert _map(spark, parse_number, ["[123.4]", "5.1]", "ND", "n.d.", "1e3"]) == [123.4, 5.1, None, None, 1000.0]


def test_headline_counts(spark):
    # Made-up bulletin sentences for the test.
    texts = ["A total of 1,792 confirmed cases and 625 deaths were reported.",
             "As of 3 June 2026, 412 confirmed cases", "There were 12 confirmed\ncases.", "No counts here.",
             "Deaths: , deaths", "15 Confirmed Cases"]
    got = _map(spark, lambda c: F.struct(headline_count(c, "confirmed cases"), headline_count(c, "deaths")), texts)
    assert [tuple(r) for r in got] == [(1792, 625), (2026412, None), (None, None), (None, None), (None, None),
                                       (15, None)]


def test_lexicon(spark):
    # Made-up bulletin sentences for the test.
    texts = ["Cross-border spread to Goma and Rubavu; insecurity persists.", "public health\nemergency", "nothing"]
    sev = _map(spark, lambda c: lexicon_flags(c, SEVERITY_TERMS), texts)
    bor = _map(spark, lambda c: lexicon_flags(c, BORDER_TERMS), texts)
    assert sev == [["cross-border", "insecurity"], [], []]
    assert bor == [["border", "goma", "rubavu"], [], []]


def test_sanitize_name():
    assert sanitize_name("flowminder_short_trips__outflow_20260430__static.matrix") == \
        "flowminder_short_trips_outflow_20260430_static_matrix"
    assert sanitize_name("__Weird Name!!") == "weird_name"
