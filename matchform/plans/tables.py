"""Jobs over team histories: league tables, home advantage, pressing, runs, recent matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.ml.ratings import rate_teams
from matchform.operators import joins as J
from matchform.operators import tables as TB
from matchform.plans.features import team_rows_with_ids
from matchform.sources import loads
from matchform.sources.tables import read_table


def _rows(spark: SparkSession, root: str, keep_path: bool = False) -> DataFrame:
    return loads.team_rows(read_table(spark, root, "team_matches"), keep_path=keep_path)


def league_standings_by_date(spark: SparkSession, root: str) -> DataFrame:
    """League table of every league and season after each match day."""
    return TB.standings_by_date(_rows(spark, root))


def final_league_tables(spark: SparkSession, root: str) -> DataFrame:
    """Final table of each league season with results, goals, xG and expected points."""
    return TB.final_tables(_rows(spark, root)).select(
        "league", "season", "team_id", "team", "played", "wins", "draws", "losses",
        "goals_for", "goals_against", "points", "xg_for", "xg_against", "xpts_total", "rank",
    )


def expected_points_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far each team's points in a league season ran above or below its expected points."""
    return TB.expected_points_gap(_rows(spark, root))


def home_advantage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Home win, draw and away win rates and average goals per league and season."""
    return TB.home_advantage(_rows(spark, root))


def pressing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Season pressing intensity per team, own and conceded, ranked within the league."""
    raw = read_table(spark, root, "team_matches").distinct()
    rows = raw.select(
        loads.C.league_from_path(F.col("source_path")).alias("league"),
        loads.C.team_id_from_path(F.col("source_path")).alias("team_id"),
        loads.C.season_of(loads.C.kickoff(F.col("date"))).alias("season"),
        "ppda",
        "ppda_allowed",
    ).filter(F.col("team_id").isNotNull() & F.col("season").isNotNull())
    return TB.pressing(rows)


def unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each team's longest run of matches without defeat in each season."""
    return TB.longest_unbeaten(_rows(spark, root))


def latest_team_matches(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each team's five most recent matches, latest first."""
    out = TB.latest_matches(_rows(spark, root), k=k)
    return out.select("team_id", "team", "datetime", "h_a", "scored", "missed", "result", "recency")


def team_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's strength in goals per season, adjusted for its opponents and home advantage.

    All matches whose two team rows are known count, those of cups too, which
    makes the teams of different leagues comparable.
    """
    rows = J.opponent_values(team_rows_with_ids(spark, root), {"team_id": "away", "h_a": "away_side"})
    known = rows.where("h_a = 'h' and away_side = 'a' and away <> team_id")
    return rate_teams(known.selectExpr("season", "team_id as home", "away", "scored - missed as margin"))
