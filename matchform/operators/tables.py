"""League tables, home advantage, pressing, runs and recent matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.features import history_order
from matchform.operators.windows import RunningSpec, month_block, running

LEAGUE_SEASON = ["league", "season"]


def _table_rank(partition: list[str]) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(
        F.col("points").desc(),
        (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc(),
        F.col("team_id").asc(),
    )
    return F.row_number().over(w).cast("int")


def final_tables(rows: DataFrame) -> DataFrame:
    """One row per (league, season, team) with results, goals, xG, xpts and rank."""
    agg = rows.groupBy("league", "season", "team_id").agg(
        F.max("team").alias("team"),
        F.count(F.lit(1)).cast("int").alias("played"),
        F.sum(F.when(F.col("scored") > F.col("missed"), 1).otherwise(0)).cast("int").alias("wins"),
        F.sum(F.when(F.col("scored") == F.col("missed"), 1).otherwise(0)).cast("int").alias("draws"),
        F.sum(F.when(F.col("scored") < F.col("missed"), 1).otherwise(0)).cast("int").alias("losses"),
        F.sum("scored").cast("bigint").alias("goals_for"),
        F.sum("missed").cast("bigint").alias("goals_against"),
        F.sum("pts").cast("bigint").alias("points"),
        F.coalesce(F.sum("xG"), F.lit(0.0)).alias("xg_for"),
        F.coalesce(F.sum("xGA"), F.lit(0.0)).alias("xg_against"),
        F.coalesce(F.sum("xpts"), F.lit(0.0)).alias("xpts_total"),
    )
    return agg.withColumn("rank", _table_rank(LEAGUE_SEASON))


def expected_points_gap(rows: DataFrame) -> DataFrame:
    """Points against expected points per team season, ranked by over-performance.

    gap = points - xpts; gap_per_match = gap / played; rank 1 is the team
    that most exceeded its expected points in its league season.
    """
    table = final_tables(rows)
    gap = F.col("points") - F.col("xpts_total")
    out = table.select(
        "league",
        "season",
        "team_id",
        "team",
        "played",
        "points",
        F.col("xpts_total").alias("xpts"),
        gap.alias("gap"),
        (gap / F.col("played")).alias("gap_per_match"),
    )
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.col("gap").desc(), F.col("team_id"))
    return out.withColumn("gap_rank", F.row_number().over(w).cast("int"))


def standings_by_date(rows: DataFrame) -> DataFrame:
    """The league table of every league season after each of its match days.

    Rows are first reduced to one per team and day; every team of the league
    season then gets a row for every match day of that season (teams joined
    to days on league and season), carries its running totals forward, and
    is ranked within the day.
    """
    daily = rows.groupBy("league", "season", "team_id", "match_date").agg(
        F.count(F.lit(1)).alias("d_played"),
        F.sum("pts").alias("d_points"),
        F.sum("scored").alias("d_for"),
        F.sum("missed").alias("d_against"),
    )
    teams = daily.select("league", "season", "team_id").distinct()
    days = daily.select("league", "season", F.col("match_date").alias("standing_date")).distinct()
    grid = teams.join(days, LEAGUE_SEASON).join(
        daily.withColumnRenamed("match_date", "standing_date"),
        ["league", "season", "team_id", "standing_date"],
        "left",
    )
    w = Window.partitionBy("league", "season", "team_id").orderBy("standing_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = grid.select(
        "league",
        "season",
        "standing_date",
        "team_id",
        F.coalesce(F.sum("d_played").over(w), F.lit(0)).cast("int").alias("played"),
        F.coalesce(F.sum("d_points").over(w), F.lit(0)).cast("bigint").alias("points"),
        F.coalesce(F.sum("d_for").over(w), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("d_against").over(w), F.lit(0)).cast("bigint").alias("goals_against"),
    )
    return totals.withColumn("rank", _table_rank(["league", "season", "standing_date"]))


def home_advantage(rows: DataFrame) -> DataFrame:
    """Home win, draw and away win rates and mean goals per league and season."""
    home = rows.filter(F.col("h_a") == "h")
    n = F.count(F.lit(1))
    return home.groupBy("league", "season").agg(
        n.alias("matches"),
        (100.0 * F.avg(F.when(F.col("scored") > F.col("missed"), 1.0).otherwise(0.0))).alias("home_win_pct"),
        (100.0 * F.avg(F.when(F.col("scored") == F.col("missed"), 1.0).otherwise(0.0))).alias("draw_pct"),
        (100.0 * F.avg(F.when(F.col("scored") < F.col("missed"), 1.0).otherwise(0.0))).alias("away_win_pct"),
        F.avg("scored").alias("avg_home_goals"),
        F.avg("missed").alias("avg_away_goals"),
    )


def pressing(rows_with_structs: DataFrame) -> DataFrame:
    """Season passes allowed per defensive action, own and conceded, ranked in the league.

    ``rows_with_structs`` carries the ``ppda`` and ``ppda_allowed`` structs.
    A ratio sums attacks and defensive actions over rows whose struct is
    present and is NULL when there is no such row or no defensive action.
    """
    own = F.col("ppda").isNotNull()
    conceded = F.col("ppda_allowed").isNotNull()
    agg = rows_with_structs.groupBy("league", "season", "team_id").agg(
        F.count(F.when(own, 1)).alias("rows_with_ppda"),
        F.sum(F.when(own, F.col("ppda.att"))).alias("_att"),
        F.sum(F.when(own, F.col("ppda.def"))).alias("_def"),
        F.sum(F.when(conceded, F.col("ppda_allowed.att"))).alias("_a_att"),
        F.sum(F.when(conceded, F.col("ppda_allowed.def"))).alias("_a_def"),
    )
    out = agg.select(
        "league",
        "season",
        "team_id",
        "rows_with_ppda",
        F.when(F.col("_def") != 0, F.col("_att") / F.col("_def")).alias("ppda"),
        F.when(F.col("_a_def") != 0, F.col("_a_att") / F.col("_a_def")).alias("ppda_allowed"),
    )
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.col("ppda").asc_nulls_last(), F.col("team_id"))
    return out.withColumn("press_rank", F.row_number().over(w).cast("int"))


def longest_unbeaten(rows: DataFrame) -> DataFrame:
    """Each team season's longest block of consecutive matches without defeat.

    A gaps-and-islands count: a row's position minus the number of unbeaten
    rows up to it is constant along a block of unbeaten rows.  Positions
    come from the month-blocked running operator, so a team with a huge
    season is still spread over many tasks.
    """
    flagged = rows.withColumns(
        {
            "_unbeaten": (F.col("scored") >= F.col("missed")).cast("int"),
            "_block": month_block(F.col("datetime")),
        }
    )
    spec = RunningSpec(
        group=("team_id", "season"),
        order=history_order(("datetime", "h_a", "scored", "missed")),
        sums=["_unbeaten"],
        block="_block",
        prefix="_ub_",
    )
    ran = running(flagged, spec)
    island = F.col("_ub_position") - F.col("_ub_sum__unbeaten") - 1
    runs = (
        ran.filter(F.col("_unbeaten") == 1)
        .withColumn("_island", island)
        .groupBy("team_id", "season", "_island")
        .agg(
            F.count(F.lit(1)).alias("_len"),
            F.min("_ub_position").alias("_first"),
            F.min_by("datetime", "_ub_position").alias("_start"),
            F.max_by("datetime", "_ub_position").alias("_end"),
        )
    )
    best = runs.groupBy("team_id", "season").agg(
        F.max_by(F.struct("_len", "_start", "_end"), F.struct(F.col("_len"), -F.col("_first"))).alias("_best")
    )
    matches = rows.groupBy("team_id", "season").agg(F.count(F.lit(1)).cast("int").alias("matches"))
    out = matches.join(best, ["team_id", "season"], "left")
    return out.select(
        "team_id",
        "season",
        "matches",
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("int").alias("longest_unbeaten"),
        F.col("_best._start").alias("run_start"),
        F.col("_best._end").alias("run_end"),
    )


def latest_matches(rows: DataFrame, k: int = 5) -> DataFrame:
    """Each team's ``k`` most recent rows; ties on kick-off share a recency.

    recency = 1 + rows of the team with a later kick-off.  An exact two-stage
    top-k: a row in the team's top k is also in the top k of its month, so
    each month is cut to its top k first (in parallel), and the team-wide
    rank runs over at most k rows per month.
    """
    month = month_block(F.col("datetime"))
    w1 = Window.partitionBy("team_id", month).orderBy(F.col("datetime").desc())
    cut = rows.withColumn("_r", F.rank().over(w1)).filter(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy("team_id").orderBy(F.col("datetime").desc())
    ranked = cut.withColumn("recency", F.rank().over(w2).cast("int"))
    return ranked.filter(F.col("recency") <= k)


def chronological(df: DataFrame, keys=("team_id",), last: int | None = None) -> DataFrame:
    """Rows in kick-off order; with ``last``, only the latest ``last`` rows, newest first."""
    if last is None:
        return df.orderBy("datetime", *keys)
    return df.orderBy(F.col("datetime").desc(), *[F.col(k).desc() for k in keys]).limit(last)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates and filling absent columns with NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
