"""Jobs over the match rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import players as PL
from matchform.sources import loads
from matchform.sources.tables import read_table


def _rosters(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_rosters(read_table(spark, root, "rosters")).rows


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per player and team computed from match rosters."""
    return PL.season_totals(_rosters(spark, root))


def player_per90_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the ten best goals-plus-assists per 90 minutes among players with 900+ minutes."""
    return PL.per90_leaders(_rosters(spark, root))


def player_start_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive team matches started, per player, team and season."""
    return PL.start_streaks(_rosters(spark, root))


def squad_leaders_pre_match(spark: SparkSession, root: str) -> DataFrame:
    """Before each match, the highest season goals and assists of any single player of the team."""
    return PL.squad_leaders(_rosters(spark, root))


def roster_macro_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position group of every roster row through the position lookup, with a default."""
    return PL.macro_positions(_rosters(spark, root), read_table(spark, root, "positions"))


def substitution_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per substitution: who left, who came on, team, match and minute."""
    return PL.substitutions(_rosters(spark, root))


def player_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Players whose stored name varies, and whether normalising resolves it."""
    return PL.name_conflicts(read_table(spark, root, "rosters"))


def starting_lineup_strength(spark: SparkSession, root: str) -> DataFrame:
    """How dangerous and how settled each starting eleven is before each match."""
    return PL.lineup_strength(_rosters(spark, root))
