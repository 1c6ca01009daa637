"""Incremental merges: equal to a full rebuild, idempotent, order-free."""

import datetime as dt

from zonewatch.operators.panel import without_copies


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lines_are_brought_together_before_copies_are_removed(spark):
    """Tasks that read many small lines must not hold them all to find the few copies (made-up rows)."""
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 2.0), ("a", 1, None), ("a", 1, None), ("a", 2, 2.0)], "path string, line_no int, value double")
    once = without_copies(rows, "path", "line_no")
    assert sorted(map(str, once.collect())) == sorted(map(str, set(rows.collect())))
    plan = once._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
