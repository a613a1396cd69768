"""Profiling and data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import profile as PR
from matchform.operators import quality as Q
from matchform.session import new_work_dir
from matchform.sources import loads
from matchform.sources.tables import read_table

# Team match columns profiled for missing values (the pressing structs split in four).
PROFILED = [
    "source_path", "h_a", "xG", "xGA", "npxG", "npxGA", "deep", "deep_allowed", "scored", "missed",
    "xpts", "result", "date", "wins", "draws", "loses", "pts", "npxGD",
    "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def",
]
# Numeric team match columns for histograms and quantiles.
NUMERIC = [
    "xG", "xGA", "npxG", "npxGA", "deep", "deep_allowed", "scored", "missed", "xpts", "pts", "npxGD",
    "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def",
]


def _stored_flat(spark: SparkSession, root: str) -> DataFrame:
    return C.flatten_ppda(read_table(spark, root, "team_matches"))


def feature_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per team match column, ranked by how much is missing."""
    return PR.missing_profile(_stored_flat(spark, root), PROFILED)


def feature_histograms(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Ten equal-width right-closed bins for each numeric team match column."""
    return PR.histograms(_stored_flat(spark, root), NUMERIC, bins)


def feature_quantile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of each numeric team match column."""
    return PR.quantiles(_stored_flat(spark, root), NUMERIC)


def team_match_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Team rows stored more than once or with contradicting fields.

    Writes the flagged rows to ``<out>/quarantine`` and one copy of every
    row without a contradiction to ``<out>/clean``; returns the flagged rows.
    """
    out = out or new_work_dir(spark, "team-validation")
    checked = Q.team_match_checks(read_table(spark, root, "team_matches"))
    checked = checked.persist()
    flagged = checked.filter(F.size("reasons") > 0)
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = checked.filter(F.size(F.array_remove("reasons", "duplicate")) == 0).drop("copies", "reasons")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    checked.unpersist()
    result = spark.read.parquet(f"{out}/quarantine")
    return result.select("source_path", "date", "h_a", "scored", "missed", "copies", "reasons")


def roster_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roster rows that repeat or break basic rules, with one clean copy of every valid row written apart."""
    out = out or new_work_dir(spark, "roster-validation")
    checked = Q.roster_checks(read_table(spark, root, "rosters")).persist()
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = checked.filter(F.size(F.array_remove("reasons", "duplicate")) == 0).drop("copies", "reasons")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    checked.unpersist()
    return spark.read.parquet(f"{out}/quarantine").select("id", "matchId", "copies", "reasons")


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose score disagrees with the goals credited to players, or without a home history row."""
    rosters = loads.load_rosters(read_table(spark, root, "rosters")).rows
    teams = loads.team_rows(read_table(spark, root, "team_matches"))
    return Q.score_checks(rosters, teams)


# Snapshot fields compared with roster totals: (snapshot column, roster column).
SNAPSHOT_FIELDS = [
    ("games", "appearances"),
    ("time", "minutes"),
    ("goals", "goals"),
    ("assists", "assists"),
    ("shots", "shots"),
    ("key_passes", "key_passes"),
    ("yellow_cards", "yellow_cards"),
    ("red_cards", "red_cards"),
    ("xG", "xG"),
    ("xA", "xA"),
]


def player_snapshot_reconciliation(spark: SparkSession, root: str, tolerance: float = 1e-6) -> DataFrame:
    """Stored player season snapshots against totals rebuilt from match rosters.

    Roster rows take the league of their team's history row on the same
    day, so cup matches stay out of league snapshots.  One row per
    (league, season, player, field) that differs by more than ``tolerance``,
    or per player present on one side only (field 'row').
    """
    rosters = loads.load_rosters(read_table(spark, root, "rosters")).rows
    teams = loads.team_rows(read_table(spark, root, "team_matches")).select("team_id", "match_date", "league").distinct()
    with_league = rosters.join(teams, ["team_id", "match_date"])
    season = C.season_of(F.col("match_date"))
    rebuilt = with_league.withColumn("season", season).groupBy("league", "season", F.col("player_id").alias("id")).agg(
        F.count(F.lit(1)).cast("double").alias("appearances"),
        F.sum("time").cast("double").alias("minutes"),
        F.sum("goals").cast("double").alias("goals"),
        F.sum("assists").cast("double").alias("assists"),
        F.sum("shots").cast("double").alias("shots"),
        F.sum("key_passes").cast("double").alias("key_passes"),
        F.sum("yellow_card").cast("double").alias("yellow_cards"),
        F.sum("red_card").cast("double").alias("red_cards"),
        F.coalesce(F.sum("xG"), F.lit(0.0)).alias("xG"),
        F.coalesce(F.sum("xA"), F.lit(0.0)).alias("xA"),
    )
    stored = read_table(spark, root, "player_seasons").dropDuplicates(["league", "season", "id"])
    stored = stored.select(
        "league", "season", "id", "player_name", *[F.col(s).cast("double").alias(f"_s_{s}") for s, _ in SNAPSHOT_FIELDS]
    )
    # Snapshots cover league matches only: leave out leagues that have none.
    leagues = stored.select("league").distinct()
    rebuilt = rebuilt.join(leagues, "league", "left_semi")
    both = stored.join(rebuilt.withColumn("_r", F.lit(True)), ["league", "season", "id"], "full")
    pairs = [
        F.struct(F.lit(s).alias("field"), F.col(f"_s_{s}").alias("stored"), F.col(r).alias("rebuilt"))
        for s, r in SNAPSHOT_FIELDS
    ]
    whole = F.struct(
        F.lit("row").alias("field"),
        F.when(F.col("player_name").isNotNull(), F.lit(1.0)).alias("stored"),
        F.when(F.col("_r"), F.lit(1.0)).alias("rebuilt"),
    )
    long = both.select("league", "season", "id", "player_name", F.inline(F.array(whole, *pairs)))
    one_side = F.col("field") == "row"
    differs = (
        F.when(one_side, F.col("stored").isNull() | F.col("rebuilt").isNull())
        .otherwise(F.col("stored").isNotNull() & F.col("rebuilt").isNotNull() & (F.abs(F.col("stored") - F.col("rebuilt")) > tolerance))
    )
    status = (
        F.when(one_side & F.col("stored").isNull(), "missing_in_snapshot")
        .when(one_side & F.col("rebuilt").isNull(), "missing_in_rosters")
        .otherwise("differs")
    )
    return long.filter(differs).select("league", "season", "id", "player_name", "field", "stored", "rebuilt", status.alias("status"))


def player_snapshot_reconciliation_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field in which a stored player season differs from its league's match rosters."""
    return Q.compare_player_seasons(
        read_table(spark, root, "player_seasons"),
        loads.load_rosters(read_table(spark, root, "rosters")).rows,
        loads.team_rows(read_table(spark, root, "team_matches")),
    )
