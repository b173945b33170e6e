"""The fifteen models wired into one lazily built lineage.

``Models`` binds the model functions to one set of inputs. Each model is built
once per instance (some models count a small lookup before broadcasting it),
and downstream models reuse the same DataFrame objects, so Catalyst sees one
plan per query and can reuse exchanges between branches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from peerlens.plans import careers, dimensions, seasons, staging
from peerlens.sources.tables import Inputs

# Model name -> materialisation and layer, in dependency order.
MODEL_LAYERS = {
    "stg_players": ("view", "staging"),
    "stg_player_season_stats": ("view", "staging"),
    "stg_teams": ("view", "staging"),
    "stg_award_winners": ("view", "staging"),
    "dim_players": ("table", "core"),
    "dim_teams": ("table", "core"),
    "int_player_season_enriched": ("view", "intermediate"),
    "int_player_career_totals": ("view", "intermediate"),
    "int_player_award_counts": ("view", "intermediate"),
    "int_player_peer_benchmarks": ("view", "intermediate"),
    "fct_player_season_stats": ("table", "core"),
    "fct_player_career": ("table", "core"),
    "fct_player_dominance": ("table", "analytics"),
    "mart_greats_comparison": ("table", "analytics"),
    "mart_focal_case": ("table", "analytics"),
}

# Model name -> the models that must be sound before it is built.
MODEL_INPUTS = {
    "stg_players": (),
    "stg_player_season_stats": (),
    "stg_teams": (),
    "stg_award_winners": (),
    "dim_players": ("stg_players",),
    "dim_teams": ("stg_teams",),
    "int_player_season_enriched": ("stg_player_season_stats", "dim_players", "dim_teams"),
    "int_player_career_totals": ("int_player_season_enriched",),
    "int_player_award_counts": ("stg_award_winners",),
    "int_player_peer_benchmarks": ("int_player_season_enriched",),
    "fct_player_season_stats": ("int_player_season_enriched", "int_player_peer_benchmarks"),
    "fct_player_career": ("int_player_career_totals", "int_player_award_counts"),
    "fct_player_dominance": ("int_player_career_totals",),
    "mart_greats_comparison": ("fct_player_career", "fct_player_dominance"),
    "mart_focal_case": ("fct_player_career", "int_player_career_totals", "int_player_peer_benchmarks"),
}

# Stored sort order of table models whose readers expect one.
MODEL_SORT = {
    "fct_player_season_stats": ("season_year", "points_rank"),
    "fct_player_dominance": ("all_time_points_rank",),
    "mart_greats_comparison": ("all_time_points_rank",),
}


class Models:
    """All models over one set of inputs, for one focal player."""

    def __init__(self, inputs: Inputs, focal_id: int, milestone_points: int = 100):
        self.inputs = inputs
        self.focal_id = focal_id
        self.milestone_points = milestone_points
        self._replaced: dict[str, DataFrame] = {}

    def replace(self, name: str, df: DataFrame) -> None:
        """Make downstream models read ``df`` (for example a stored copy) as model ``name``."""
        self._replaced[name] = df
        self.__dict__[name] = df

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def stg_players(self) -> DataFrame:
        return staging.stg_players(self.inputs.raw_players)

    @cached_property
    def stg_player_season_stats(self) -> DataFrame:
        return staging.stg_player_season_stats(self.inputs.raw_season_stats)

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.inputs.teams)

    @cached_property
    def stg_award_winners(self) -> DataFrame:
        return staging.stg_award_winners(self.inputs.award_winners)

    @cached_property
    def dim_players(self) -> DataFrame:
        return dimensions.dim_players(self.stg_players)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return dimensions.dim_teams(self.stg_teams)

    @cached_property
    def int_player_season_enriched(self) -> DataFrame:
        return seasons.season_enriched(self.stg_player_season_stats, self.dim_players, self.dim_teams)

    @cached_property
    def int_player_career_totals(self) -> DataFrame:
        # The career hub feeds every career model, often several times per query
        # (size checks, rank histograms, range-sort sampling); it holds one row per
        # career, so it is kept once instead of re-aggregating all season lines.
        totals = careers.career_totals(self.stg_player_season_stats, self.dim_players, self.dim_teams, self.milestone_points)
        return totals.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def int_player_award_counts(self) -> DataFrame:
        return careers.award_counts(self.stg_award_winners)

    @cached_property
    def _line_copies(self) -> DataFrame:
        return seasons.line_copies(self.stg_player_season_stats, self.dim_players, self.dim_teams)

    @cached_property
    def int_player_peer_benchmarks(self) -> DataFrame:
        return seasons.peer_benchmarks(self.int_player_season_enriched, copies=self._line_copies)

    @cached_property
    def points_benchmarks(self) -> DataFrame:
        """The peer benchmarks by points alone, for reports that need no other rank."""
        return seasons.peer_benchmarks(self.int_player_season_enriched, metrics=("points",), copies=self._line_copies)

    @cached_property
    def fct_player_season_stats(self) -> DataFrame:
        return seasons.season_fact(self.stg_player_season_stats, self.dim_players, self.dim_teams)

    @cached_property
    def fct_player_career(self) -> DataFrame:
        return careers.career_fact(self.int_player_career_totals, self.int_player_award_counts)

    @cached_property
    def fct_player_dominance(self) -> DataFrame:
        return careers.dominance(self.int_player_career_totals, self.focal_id)

    @cached_property
    def mart_greats_comparison(self) -> DataFrame:
        return careers.greats_comparison(self.fct_player_career, self.fct_player_dominance)

    @cached_property
    def mart_focal_case(self) -> DataFrame:
        return careers.focal_case(
            self.fct_player_career, self.int_player_career_totals, self.int_player_peer_benchmarks,
            self.inputs.cup_champions, self.focal_id,
        )
