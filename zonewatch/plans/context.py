"""Lazily built intermediate tables shared by the named jobs.

``Landing`` holds the session and the folder of landing tables and builds
each intermediate DataFrame once per instance.  Nothing is computed until an
action runs; a job that reuses a table several times can ``persist`` it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import panel as P
from ..session import work_dir
from ..sources import attributes as A
from ..sources import fragments as FR
from ..sources.landing import read_table
from ..sources.sinks import publish_and_read

EPICENTER = "Kivalu Centre"


class Landing:
    def __init__(self, spark: SparkSession, data_dir: str, epicenter: str = EPICENTER):
        self.spark = spark
        self.data_dir = data_dir
        self.epicenter = epicenter
        self._panel_stored = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # ---------------------------------------------------------------- reports
    @cached_property
    def sitrep_lines(self) -> DataFrame:
        return self.table("sitrep_lines")

    @cached_property
    def response_lines(self) -> DataFrame:
        return self.table("response_lines")

    @cached_property
    def sitrep(self) -> DataFrame:
        """Parsed sitrep data lines (copies kept)."""
        return FR.parse_sitrep(self.sitrep_lines)

    @cached_property
    def response(self) -> DataFrame:
        return FR.parse_response(self.response_lines)

    @cached_property
    def panel(self) -> DataFrame:
        return P.sitrep_panel(self.sitrep)

    def store_panel(self) -> DataFrame:
        """Write the panel once, for jobs that read it several times, and use that copy from now on."""
        if not self._panel_stored:
            self.panel = publish_and_read(self.panel, work_dir(self.spark, "panel"), "sitrep_panel")
            self._panel_stored = True
        return self.panel

    # ---------------------------------------------------------------- attributes
    @cached_property
    def mobility_values(self) -> DataFrame:
        return A.mobility_values(self.table("mobility_lines"))

    @cached_property
    def mobility(self) -> DataFrame:
        A.assert_twins_agree(A.mobility_twin_report(self.mobility_values))
        return A.mobility_table(self.mobility_values)

    @cached_property
    def population(self) -> DataFrame:
        return A.population_table(self.table("population_lines"))

    @cached_property
    def aliases(self) -> DataFrame:
        return A.alias_map(self.table("zone_aliases"))

    @cached_property
    def matrix_lines(self) -> DataFrame:
        return self.table("travel_matrix_lines")

    @cached_property
    def matrix_rows(self) -> DataFrame:
        """Rows of the travel matrices, after the diagonal check passed."""
        A.assert_diagonals_zero(A.diagonal_report(self.matrix_lines))
        return A.matrix_rows(self.matrix_lines, self.aliases)

    @cached_property
    def matrix_columns(self) -> DataFrame:
        return A.matrix_columns(self.matrix_rows)

    @cached_property
    def edges(self) -> DataFrame:
        """Alias-resolved travel edges, after the diagonal check passed."""
        A.assert_diagonals_zero(A.diagonal_report(self.matrix_lines))
        return A.travel_edges(self.matrix_lines, self.aliases)

    @cached_property
    def epicenter_minutes(self) -> DataFrame:
        out = A.epicenter_minutes(self.edges, self.epicenter)
        if out.isEmpty():
            raise ValueError(f"epicentre {self.epicenter!r} is not a destination of any travel matrix")
        return out

    @cached_property
    def boundaries(self) -> DataFrame:
        return A.boundary_features(self.table("zone_boundaries"))
