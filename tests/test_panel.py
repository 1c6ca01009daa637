"""Fragment parsing and the latest-wins panel on made-up landing lines."""

import datetime as dt

from zonewatch.operators import panel as P
from zonewatch.plans import features, profiles
from zonewatch.plans.context import Landing
from zonewatch.sources import attributes as A
from zonewatch.sources import fragments as FR
from zonewatch.sources.landing import SCHEMAS

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sitrep_lines"])


def test_latest_wins_and_headers(spark):
    p1 = "landing/2026-05-01/r1/insp_sitrep__cumulative_confirmed_cases.csv"
    p2 = "landing/2026-05-03/r1/insp_sitrep__cumulative_confirmed_cases.csv"
    p3 = "landing/2026-05-03/r2/insp_sitrep__new_suspected_cases.csv"
    skip = "landing/2026-05-03/r3/insp_sitrep__new_confirmed_cases.csv"
    later = T0 + dt.timedelta(days=2)
    rows = [
        (1, p1, 1, "\ufeffnom", "date", "value", T0),
        (1, p1, 2, "Goma", "01/05/2026", "10", T0),
        (1, p1, 2, "Goma", "01/05/2026", "10", T0),  # the same file landed twice
        (1, p1, 3, "NA", "01/05/2026", "99", T0),
        (1, p1, 4, "Beni", "bad day", "3", T0),
        (2, p2, 1, "Zone de Santé GOMA", "2026-05-01", "12", later),  # revision, no header
        (2, p2, 2, "Goma", "2026-05-02", "ND", later),
        (2, p3, 1, "nom", "date", "value", later),
        (2, p3, 2, "goma", "1/5/2026", "4", later),
        (3, skip, 1, "Nom", "Date", "Value", later),
        (3, skip, 2, "Goma", "01/05/2026", "7", later),
    ]
    parsed = FR.parse_sitrep(_lines(spark, rows))
    panel = {(r["zone"], r["date"]): r for r in P.sitrep_panel(parsed).collect()}
    assert set(panel) == {("Goma", dt.date(2026, 5, 1)), ("Goma", dt.date(2026, 5, 2))}
    day1 = panel[("Goma", dt.date(2026, 5, 1))]
    assert day1["cumulative_confirmed_cases"] == 12.0
    assert day1["new_suspected_cases"] == 4.0
    assert day1["new_confirmed_cases"] is None
    assert panel[("Goma", dt.date(2026, 5, 2))]["cumulative_confirmed_cases"] is None
    national = P.national_rows(parsed).collect()
    assert [(r["metric"], r["value"], r["n_lines"]) for r in national] == [("cumulative_confirmed_cases", 99.0, 1)]
    quarantined = P.undated_rows(parsed).collect()
    assert [(r["zone"], r["date_raw"], r["value"]) for r in quarantined] == [("Beni", "bad day", 3.0)]
    skipped = FR.skipped_files(_lines(spark, rows), "sitrep").collect()
    assert [(r["path"], r["reason"], r["header"], r["n_lines"]) for r in skipped] == \
        [(skip, "header_case", "Nom,Date,Value", 2)]


def test_panel_ignores_row_order(spark):
    p = "landing/x/insp_sitrep__cumulative_suspected_cases.csv"
    rows = [(1, p, i + 1, "Z", "2026-05-01", str(i), T0 + dt.timedelta(hours=i % 3)) for i in range(12)]
    a = P.sitrep_panel(FR.parse_sitrep(_lines(spark, rows))).collect()
    b = P.sitrep_panel(FR.parse_sitrep(_lines(spark, list(reversed(rows))).repartition(5))).collect()
    assert a == b
    assert a[0]["cumulative_suspected_cases"] == 11.0


def test_mobility_table_keeps_zones_of_both_regions(spark):
    # Made-up zones: one named in two regions' files with the same value, one without a second measure.
    share, flow = "flowminder_short_trips__share", "flowminder_short_trips__flow"
    files = {f"mobility/north/{share}.csv": ["Lumo,0.25", "Tafa Hill,ND"],
             f"mobility/south/{share}.csv": ["Lumo,0.25", "Orvi,0.5"],
             f"mobility/south/{flow}.csv": ["Orvi,40"]}
    rows = [(path, i, line.split(",")) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    values = A.mobility_values(spark.createDataFrame(rows, SCHEMAS["mobility_lines"]))
    got = {r["zone"]: tuple(r)[1:] for r in A.mobility_table(values, measures=["share", "flow"]).collect()}
    assert {z: v for z, v in got.items() if any(x is not None for x in v)} == {"Lumo": (0.25, None), "Orvi": (0.5, 40.0)}


def test_response_panel_takes_the_later_answer(spark):
    # Made-up answers: the second file corrects the first for one zone and day.
    later = T0 + dt.timedelta(days=2)
    name = "landing/d/{}/public_health_response__{}.csv"
    rows = [(1, name.format("north", "coordination"), 1, "Lumo", "03/06/2026", "non", T0),
            (2, name.format("south", "coordination"), 1, "LUMO", "2026-06-03", "oui", later),
            (2, name.format("south", "vaccination_teams"), 1, "Orvi", "2026-06-04", "7", later)]
    parsed = FR.parse_response(spark.createDataFrame(rows, SCHEMAS["response_lines"]))
    got = {(r["zone"].lower(), r["date"].day): (r["coordination"], r["vaccination_teams"])
           for r in P.response_panel(parsed, ["coordination", "vaccination_teams"]).collect()}
    assert got == {("lumo", 3): ("oui", None), ("orvi", 4): (None, "7")}


def test_audit_of_an_empty_table(spark, small_dir):
    audit = features.StageAudit()
    left = audit.note("nothing", spark.range(5).filter("id > 9"))
    assert left.collect() == [] and [tuple(r) for r in audit.table(spark).collect()] == [(0, "nothing", 0, 1)]


def test_panel_reads_the_lines_twice_and_joins_by_file_only(spark, small_dir):
    plan = Landing(spark, small_dir).panel._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 2
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 1 and "path#" in joins[0] and "zone" not in joins[0]


def test_report_lines_are_sent_and_sorted_once(spark):
    p = "landing/x/insp_sitrep__new_suspected_cases.csv"
    panel = P.sitrep_panel(FR.parse_sitrep(_lines(spark, [(1, p, 2, "Goma", "2026-05-01", "1", T0)])))
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(zone") == 1
    assert plan.count("Sort [zone") == 1


def test_plotted_features_read_the_stored_panel(spark, small_dir):
    files = profiles.plotted_frame(Landing(spark, small_dir)).inputFiles()
    assert files and not [f for f in files if "sitrep_lines" in f]
