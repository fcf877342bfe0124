"""Every lake table as one lazily composed DataFrame.

``LakeTables`` wires the transforms of all layers together.  Without a lake
it composes one Spark plan from the raw tables up, so Catalyst prunes columns
and pushes filters across layers straight into the raw scans.  With
``store=True`` each table is written to the lake once, the first time it is
asked for, and read back: later tables then start from the stored Parquet,
which cuts the lineage and lets a table that feeds several others (driver-race
performance feeds four) be computed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitwall.plans import facts, marts, silver
from pitwall.sources.lake import Lake
from pitwall.sources.raw import RawTables

# Tables stored partitioned by season: the large, season-scoped facts.
SEASON_PARTITIONED = {
    ("silver", "results"), ("silver", "qualifying"), ("silver", "sprint_results"),
    ("silver", "pit_stops"), ("silver", "lap_times"),
    ("intermediate", "driver_race_performance"), ("intermediate", "lap_pace_normalized"),
    ("intermediate", "pit_stop_efficiency"),
}

SILVER_TABLES = [
    "seasons", "circuits", "drivers", "constructors", "status", "races", "results",
    "qualifying", "sprint_results", "driver_standings", "constructor_standings",
    "pit_stops", "lap_times",
]
INTERMEDIATE_TABLES = [
    "race_facts", "driver_race_performance", "constructor_race_performance",
    "lap_pace_normalized", "pit_stop_efficiency", "qualifying_vs_race", "driver_form",
    "championship_state",
]
MART_TABLES = [
    "championship_progression", "teammate_h2h", "circuit_difficulty_index",
    "pit_crew_ranking", "driver_overperformance", "dnf_analysis", "pace_evolution",
    "race_narrative", "season_summary",
]
LAYER_TABLES = {
    "silver": SILVER_TABLES,
    "intermediate": INTERMEDIATE_TABLES,
    "marts": MART_TABLES,
}


class LakeTables:
    """Typed tables, facts and marts built from one set of raw tables."""

    def __init__(self, raw: RawTables, lake: Lake | None = None, store: bool = False,
                 on_stored: Callable[[str, str], None] | None = None):
        if store and lake is None:
            raise ValueError("store=True needs a lake")
        self.raw = raw
        self.lake = lake
        self.store = store
        self.on_stored = on_stored
        self._built: dict[tuple[str, str], DataFrame] = {}

    def get(self, layer: str, name: str) -> DataFrame:
        key = (layer, name)
        if key not in self._built:
            df = getattr(self, f"_build_{name}")()
            if self.store:
                parts = ["season"] if key in SEASON_PARTITIONED else []
                df = self.lake.write(df, layer, name, partition_by=parts)
                if self.on_stored:
                    self.on_stored(layer, name)
            self._built[key] = df
        return self._built[key]

    def silver(self, name: str) -> DataFrame:
        return self.get("silver", name)

    def intermediate(self, name: str) -> DataFrame:
        return self.get("intermediate", name)

    def mart(self, name: str) -> DataFrame:
        return self.get("marts", name)

    # -- silver -----------------------------------------------------------
    def _build_seasons(self):
        return silver.clean_seasons(self.raw.table("races"))

    def _build_circuits(self):
        return silver.clean_circuits(self.raw.table("circuits"))

    def _build_drivers(self):
        return silver.clean_drivers(self.raw.table("drivers"))

    def _build_constructors(self):
        return silver.clean_constructors(self.raw.table("constructors"))

    def _build_status(self):
        return silver.clean_status(self.raw.table("status_codes"))

    def _build_races(self):
        return silver.clean_races(self.raw.table("races"))

    def _build_results(self):
        return silver.clean_results(self.raw.table("race_results"), self.silver("races"))

    def _build_qualifying(self):
        return silver.clean_qualifying(self.raw.table("qualifying"), self.silver("races"))

    def _build_sprint_results(self):
        return silver.clean_sprint_results(
            self.raw.optional("sprint_results"), self.silver("races")
        )

    def _build_driver_standings(self):
        return silver.clean_driver_standings(self.raw.table("driver_standings"))

    def _build_constructor_standings(self):
        return silver.clean_constructor_standings(self.raw.table("constructor_standings"))

    def _build_pit_stops(self):
        return silver.clean_pit_stops(self.raw.table("pit_stops"), self.silver("races"))

    def _build_lap_times(self):
        return silver.clean_lap_times(self.raw.table("lap_times"), self.silver("races"))

    # -- intermediate -----------------------------------------------------
    def _build_race_facts(self):
        # Only the highest lap counts, so repeated rows need not be removed by a shuffle first.
        laps = silver.typed_laps(self.raw.table("lap_times"), self.silver("races"))
        return facts.race_facts(
            self.silver("races"), self.silver("results"), self.silver("qualifying"),
            self.silver("pit_stops"), laps,
        )

    def _build_driver_race_performance(self):
        return facts.driver_race_performance(
            self.silver("results"), self.silver("pit_stops"), self.silver("lap_times")
        )

    def _build_constructor_race_performance(self):
        return facts.constructor_race_performance(self.intermediate("driver_race_performance"))

    def _build_lap_pace_normalized(self):
        return facts.lap_pace_normalized(self.silver("lap_times"), self.silver("results"))

    def _build_pit_stop_efficiency(self):
        return facts.pit_stop_efficiency(
            self.silver("pit_stops"), self.silver("races"), self.silver("results")
        )

    def _build_qualifying_vs_race(self):
        return facts.qualifying_vs_race(self.silver("results"), self.silver("qualifying"))

    def _build_driver_form(self):
        return facts.driver_form(self.silver("results"))

    def _build_championship_state(self):
        return facts.championship_state(self.silver("results"), self.silver("sprint_results"))

    # -- marts ------------------------------------------------------------
    def _build_championship_progression(self):
        return marts.championship_progression(
            self.intermediate("championship_state"), self.silver("races")
        )

    def _build_teammate_h2h(self):
        return marts.teammate_h2h(self.intermediate("driver_race_performance"))

    def _build_circuit_difficulty_index(self):
        return marts.circuit_difficulty_index(
            self.intermediate("race_facts"), self.silver("lap_times"), self.silver("races")
        )

    def _build_pit_crew_ranking(self):
        return marts.pit_crew_ranking(self.intermediate("pit_stop_efficiency"))

    def _build_driver_overperformance(self):
        return marts.driver_overperformance(self.intermediate("qualifying_vs_race"))

    def _build_dnf_analysis(self):
        return marts.dnf_analysis(self.silver("results"), self.silver("status"))

    def _build_pace_evolution(self):
        return marts.pace_evolution(self.intermediate("lap_pace_normalized"))

    def _build_race_narrative(self):
        return marts.race_narrative(
            self.intermediate("race_facts"), self.intermediate("driver_race_performance")
        )

    def _build_season_summary(self):
        return marts.season_summary(
            self.silver("driver_standings"), self.silver("constructor_standings"),
            self.intermediate("race_facts"),
        )

    def register_sql_views(self, layers=("silver", "intermediate", "marts")) -> list[str]:
        """Register each table as a temporary view ``<layer>_<table>``; returns the names.

        Views over lazy plans cost nothing until a query reads them.
        """
        names = []
        for layer in layers:
            for name in LAYER_TABLES[layer]:
                view = f"{layer}_{name}"
                self.get(layer, name).createOrReplaceTempView(view)
                names.append(view)
        return names
