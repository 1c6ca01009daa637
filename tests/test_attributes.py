"""Mobility, population, travel and boundary readers on made-up landing lines."""

import pytest

from zonewatch.sources import attributes as A
from zonewatch.sources.landing import SCHEMAS


def lines(spark, table, files):
    rows = [(path, n, fields) for path, body in files.items() for n, fields in enumerate(body, 1)]
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_population_takes_the_last_field_and_the_greater_repeat(spark):
    df = lines(spark, "population_lines", {
        "population/r/worldpop__pop_count.csv": [["﻿Province", "nom", "value"], ["Umbo", "2020", "10.5"], ["umbo", "12"], ["Sefu", "x", "bad"]],
        "population/r/worldpop__pop_density.csv": [["Lumo", "3"], ["one field"]],
        "population/r/other.csv": [["Umbo", "99"]]})
    assert {tuple(r) for r in A.population_table(df).collect()} == {("Umbo", 12.0, None), ("Sefu", None, None), ("Lumo", None, 3.0)}


@pytest.fixture(scope="module")
def travel(spark):
    """Two matrices: the second names a zone by an alias, is faster one way, and has a wrong diagonal."""
    return lines(spark, "travel_matrix_lines", {
        "travel/a.csv": [["", "nom", "1", "2"], ["1", "Umbo", "0", "20"], ["2", "Sefu", "25", "0"]],
        "travel/b.csv": [["", "nom", "1", "2"], ["1", "Old Umbo", "0", "15"], ["2", "Sefu", "", "1"]]})


@pytest.fixture(scope="module")
def aliases(spark):
    return A.alias_map(spark.createDataFrame([("a", 1, "Old Umbo", "Wrong"), ("a", 2, "Old Umbo", "Umbo"), ("a", 3, "Umbo", "Umbo")],
                                             SCHEMAS["zone_aliases"]))


def test_shortest_travel_time_after_aliases(travel, aliases):
    got = {(r["origin"], r["destination"]): r["minutes"] for r in A.travel_edges(travel, aliases).collect()}
    assert got == {("Umbo", "Umbo"): 0.0, ("Umbo", "Sefu"): 15.0, ("Sefu", "Umbo"): 25.0, ("Sefu", "Sefu"): 0.0}


def test_wrong_diagonal_is_an_error(travel):
    report = A.diagonal_report(travel)
    assert {tuple(r) for r in report.collect()} == {("travel/a.csv", 2, 0, True), ("travel/b.csv", 2, 1, False)}
    with pytest.raises(ValueError, match="travel/b.csv"):
        A.assert_diagonals_zero(report)


def test_minutes_to_the_epicentre(travel, aliases):
    assert {tuple(r) for r in A.epicenter_minutes(A.travel_edges(travel, aliases), "Umbo").collect()} == {("Umbo", 0.0), ("Sefu", 25.0)}


def test_twin_files_must_agree(spark):
    folder = "mobility/r/"
    df = lines(spark, "mobility_lines", {
        f"{folder}same.csv": [["nom", "value"], ["Umbo", "1"], ["Umbo", "2"], ["Sefu", "5"]],
        f"{folder}same__static.csv": [["Umbo", "2.00001"], ["Lumo", "7"]],
        f"{folder}differs.csv": [["Umbo", "1"]], f"{folder}differs__static.csv": [["Umbo", "1.1"]],
        f"{folder}alone.csv": [["Umbo", "1"]]})
    report = A.mobility_twin_report(A.mobility_values(df))
    assert {tuple(r) for r in report.collect()} == {("r", "same", 1, 0, True), ("r", "differs", 1, 1, False)}
    with pytest.raises(ValueError, match="r/differs"):
        A.assert_twins_agree(report)


def test_boundaries_keep_features_without_a_zone(spark):
    df = spark.createDataFrame([(1, ("Umbo", "East", True), "shape"), (2, (None, None, None), None)], SCHEMAS["zone_boundaries"])
    assert [tuple(r) for r in A.boundary_features(df).orderBy("feature_id").collect()] == [
        (1, "Umbo", "East", True, "shape"), (2, None, None, None, None)]
