"""Jobs that load the stored tables and build the match feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import features as FT
from matchform.operators import joins as J
from matchform.operators.windows import RunningSpec, running
from matchform.session import new_work_dir
from matchform.sources import csv_store, loads, sinks
from matchform.sources.tables import read_table


def _team_rows(spark: SparkSession, root: str) -> DataFrame:
    return loads.team_rows(read_table(spark, root, "team_matches"))


def match_days(rosters: DataFrame) -> DataFrame:
    """(matchId, team_id, match_date) of every roster row.

    Copies need no removal here: match days are minimums and team-match
    pairs are distinct by construction, so only three columns are read.
    """
    return rosters.select("matchId", "team_id", loads.C.roster_date(F.col("date")).alias("match_date"))


def roster_days(spark: SparkSession, root: str) -> DataFrame:
    return match_days(read_table(spark, root, "rosters"))


def team_rows_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed team rows with the roster match id of the same team and day."""
    return J.attach_match_id(_team_rows(spark, root), roster_days(spark, root))


def team_match_load(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Every stored team history row, typed, with team, league, home flag, kick-off and season.

    Rows whose file name or date cannot be parsed are written to ``rejects``
    (a fresh work folder by default) with their reasons, and left out.
    """
    loaded = loads.load_team_matches(read_table(spark, root, "team_matches"))
    loaded.rejects.write.mode("append").parquet(rejects or new_work_dir(spark, "team-match-rejects"))
    return loaded.rows


def roster_load(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """One row per roster id with its typed match date.

    The number of repeated rows removed is written as a one-row report to
    ``report`` (a fresh work folder by default).
    """
    raw = read_table(spark, root, "rosters")
    loads.repeated_roster_rows(raw).write.mode("overwrite").parquet(report or new_work_dir(spark, "roster-load-report"))
    return loads.load_rosters(raw).rows


def roster_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """The teams and earliest date of every match found in the rosters."""
    return J.roster_match_keys(roster_days(spark, root))


def team_match_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct team row with the largest roster match id of its team and day."""
    return team_rows_with_ids(spark, root).select(
        "team_id", "team", "datetime", "h_a", "scored", "missed", "matchId"
    )


def _history_features(spark, root, totals, averages, form):
    rows = _team_rows(spark, root)
    return FT.season_features(rows, FT.history_order(), totals=totals, averages=averages, form=form)


def season_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Points and goals for and against accumulated before each match of a team's season."""
    out = _history_features(spark, root, FT.TOTALS, {}, {})
    return out.select(
        "team_id", "season", "datetime", "h_a", "scored", "missed",
        "season_points", "scored_goals_season", "missed_goals_season",
    )


def season_running_averages(spark: SparkSession, root: str) -> DataFrame:
    """Season-to-date averages before each match for points, goals, xG, pressing and deep passes."""
    out = _history_features(spark, root, {}, FT.AVERAGES, {})
    return out.select(
        "team_id", "season", "datetime", "h_a", "scored", "missed", *FT.AVERAGES.values()
    )


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Points and goals over the previous three matches of the season, divided by three."""
    out = _history_features(spark, root, {}, {}, FT.FORM)
    return out.select("team_id", "season", "datetime", "h_a", "scored", "missed", *FT.FORM.values())


def match_numbers(spark: SparkSession, root: str) -> DataFrame:
    """1-based chronological number of each match within its team's season."""
    spec = RunningSpec(group=FT.SEASON, order=FT.history_order(), ranges="datetime", prefix="_mn_")
    out = running(_team_rows(spark, root), spec)
    return out.select(
        "team_id", "season", "datetime", "h_a", "scored", "missed",
        F.col("_mn_position").alias("match_number"),
    )


def opponent_feature_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each team row with the opponent's team, side, points and goals from the same match."""
    rows = team_rows_with_ids(spark, root)
    cols = {"team_id": "opp_team_id", "h_a": "opp_h_a", "pts": "opp_pts", "scored": "opp_scored"}
    out = J.opponent_values(rows, cols)
    return out.select("team_id", "datetime", "h_a", "matchId", *cols.values())


def feature_table(spark: SparkSession, root: str, blocked: bool = True) -> DataFrame:
    """The feature table, computed but not stored as a whole."""
    return FT.build_feature_table(team_rows_with_ids(spark, root), blocked=blocked)


def feature_table_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the feature table, store it at ``out`` (overwriting) and return the stored table."""
    path = out or new_work_dir(spark, "feature_table")
    table = feature_table(spark, root)
    sinks.write_features(table, path)
    return sinks.read_back(spark, table, path)


def as_written_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as the legacy pandas implementation computed it, misalignments included."""
    rows = loads.load_team_matches(read_table(spark, root, "team_matches")).rows
    with_ids = J.attach_match_id(rows, roster_days(spark, root))
    return FT.as_written_feature_table(with_ids)


def features_from_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the feature table from CSV files: one per team under ``folder``, and its rosters."""
    rows = loads.team_rows(csv_store.read_team_history_csv(spark, folder))
    rosters = csv_store.read_rosters_csv(spark, f"{folder.rstrip('/')}/Rosters")
    path = out or new_work_dir(spark, "feature_table")
    table = FT.build_feature_table(J.attach_match_id(rows, match_days(rosters)))
    sinks.write_features(table, path)
    return sinks.read_back(spark, table, path)
