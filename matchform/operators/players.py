"""Player jobs over the match rosters: totals, leaders, streaks, positions, substitutions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.columns import season_of
from matchform.session import ship_package
from matchform.operators.windows import RunningSpec, month_block, order_sql, running

SUBSTITUTE_ORDER = 17


def with_row_season(rosters: DataFrame) -> DataFrame:
    """Season of each roster row from its own match day."""
    return rosters.withColumn("season", season_of(F.col("match_date")))


def season_totals(rosters: DataFrame) -> DataFrame:
    """Season totals per (player, team, season) from distinct roster rows."""
    rows = with_row_season(rosters)

    def s(c):
        return F.sum(c).cast("bigint")

    return rows.groupBy("player_id", "team_id", "season").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count(F.when(F.col("positionOrder") != SUBSTITUTE_ORDER, 1)).alias("starts"),
        s("time").alias("minutes"),
        s("goals").alias("goals"),
        s("own_goals").alias("own_goals"),
        s("assists").alias("assists"),
        s("shots").alias("shots"),
        s("key_passes").alias("key_passes"),
        F.coalesce(F.sum("xG"), F.lit(0.0)).alias("xG"),
        F.coalesce(F.sum("xA"), F.lit(0.0)).alias("xA"),
        s("yellow_card").alias("yellow_cards"),
        s("red_card").alias("red_cards"),
    )


def per90_leaders(rosters: DataFrame, top: int = 10, min_minutes: int = 900, salts: int = 16) -> DataFrame:
    """Per season, the players with the most goals plus assists per 90 minutes.

    rank = 1 + qualifying players with a strictly larger rate; every player
    with rank <= ``top`` is kept, ties included.  The ranking is an exact
    two-stage top-k: players are first ranked inside ``salts`` hash slices
    of the season (a player in the season's top k is in its slice's top k),
    so no season ever lands whole in one task.
    """
    rows = with_row_season(rosters)
    per_player = rows.groupBy("season", "player_id").agg(
        F.sum("time").cast("bigint").alias("minutes"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("assists").cast("bigint").alias("assists"),
    )
    rated = per_player.filter(F.col("minutes") >= min_minutes).withColumn(
        "per90", 90.0 * (F.col("goals") + F.col("assists")) / F.col("minutes")
    )
    salt = F.pmod(F.xxhash64("player_id"), F.lit(salts))
    w1 = Window.partitionBy("season", salt).orderBy(F.col("per90").desc())
    cut = rated.withColumn("_r", F.rank().over(w1)).filter(F.col("_r") <= top).drop("_r")
    w2 = Window.partitionBy("season").orderBy(F.col("per90").desc())
    ranked = cut.withColumn("rank", F.rank().over(w2).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("season", "player_id", "minutes", "goals", "assists", "per90", "rank")


def match_days(rosters: DataFrame) -> DataFrame:
    """One row per (matchId, team_id) with the match's earliest day and its season."""
    per_team = rosters.groupBy("matchId", "team_id").agg(F.min("match_date").alias("_d"))
    w = Window.partitionBy("matchId")
    days = per_team.withColumn("match_day", F.min("_d").over(w)).drop("_d")
    return days.withColumn("season", season_of(F.col("match_day")))


def start_streaks(rosters: DataFrame) -> DataFrame:
    """Longest run of consecutive team matches each player started, per team and season.

    A team's matches in a season are its distinct match ids ordered by day
    then id; a player's started matches form islands where the team match
    number minus the player's start count is constant.
    """
    rows = with_row_season(rosters).select(
        "player_id", "team_id", "season", "matchId", "positionOrder"
    )
    tm = match_days(rosters).withColumn("_block", month_block(F.col("match_day")))
    spec = RunningSpec(
        group=("team_id", "season"),
        order=[order_sql("match_day"), order_sql("matchId")],
        block="_block",
        prefix="_tm_",
    )
    numbered = running(tm, spec).select(
        "team_id", "season", "matchId", F.col("_tm_position").alias("match_no")
    )
    team_counts = tm.groupBy("team_id", "season").agg(F.count(F.lit(1)).cast("int").alias("team_matches"))
    started = (
        rows.filter(F.col("positionOrder") != SUBSTITUTE_ORDER)
        .select("player_id", "team_id", "matchId")
        .distinct()
        .join(numbered, ["team_id", "matchId"])
    )
    w = Window.partitionBy("player_id", "team_id", "season").orderBy("match_no")
    islands = started.withColumn("_island", F.col("match_no") - F.row_number().over(w))
    runs = islands.groupBy("player_id", "team_id", "season", "_island").agg(F.count(F.lit(1)).alias("_len"))
    per_player = runs.groupBy("player_id", "team_id", "season").agg(
        F.sum("_len").cast("int").alias("starts"), F.max("_len").cast("int").alias("longest_start_streak")
    )
    players = rows.select("player_id", "team_id", "season").distinct()
    out = players.join(per_player, ["player_id", "team_id", "season"], "left").join(
        team_counts, ["team_id", "season"], "left"
    )
    return out.select(
        "player_id",
        "team_id",
        "season",
        "team_matches",
        F.coalesce("starts", F.lit(0)).cast("int").alias("starts"),
        F.coalesce("longest_start_streak", F.lit(0)).cast("int").alias("longest_start_streak"),
    )


def squad_leaders(rosters: DataFrame) -> DataFrame:
    """Before each match, the highest season goals and assists of any one player of the team.

    A player's season total only grows, so the best total before a match is
    the running maximum, over the team's earlier matches, of each match's
    best post-match player total.
    """
    days = match_days(rosters)
    rows = rosters.select("matchId", "team_id", "player_id", "goals", "assists").join(
        days, ["matchId", "team_id"]
    )
    per_player_match = rows.groupBy("player_id", "team_id", "season", "match_day", "matchId").agg(
        F.sum("goals").alias("g"), F.sum("assists").alias("a")
    )
    wp = Window.partitionBy("player_id", "team_id", "season").orderBy("match_day", "matchId").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cum = per_player_match.withColumns({"cg": F.sum("g").over(wp), "ca": F.sum("a").over(wp)})
    best_after = cum.groupBy("team_id", "season", "match_day", "matchId").agg(
        F.max("cg").alias("bg"), F.max("ca").alias("ba")
    )
    # Running maximum over the team's earlier matches, split by month so a
    # team with very many matches is spread over many tasks.
    spec = RunningSpec(
        group=("team_id", "season"),
        order=[order_sql("match_day"), order_sql("matchId")],
        maxes=["bg", "ba"],
        block="_block",
        prefix="_sq_",
    )
    ran = running(best_after.withColumn("_block", month_block(F.col("match_day"))), spec)
    return ran.select(
        "matchId",
        "team_id",
        F.col("match_day").alias("match_date"),
        F.coalesce(F.col("_sq_max_bg"), F.lit(0)).cast("bigint").alias("top_goals"),
        F.coalesce(F.col("_sq_max_ba"), F.lit(0)).cast("bigint").alias("top_assists"),
    )


def lineup_strength(rosters: DataFrame) -> DataFrame:
    """Per match and team: how dangerous the starters were earlier in the season, and how many started last time too.

    Earlier rows count for any team, in order of match day and match id.  The
    team's last match is found by its number in the season, so two lineups meet
    player by player and not as whole sets.
    """
    days = match_days(rosters)
    spec = RunningSpec(group=("team_id", "season"), order=[order_sql("match_day"), order_sql("matchId")], ranges="match_day", prefix="_lu_")
    matches = running(days, spec).withColumnRenamed("_lu_position", "match_no")

    threat = F.coalesce("xG", F.lit(0.0)) + F.coalesce("xA", F.lit(0.0))
    when = days.select("matchId", "season", "match_day").distinct()
    played = rosters.groupBy("player_id", "matchId").agg(F.sum("time").alias("minutes"), F.sum(threat).alias("threat")).join(when, "matchId")
    earlier = Window.partitionBy("player_id", "season").orderBy("match_day", "matchId").rowsBetween(Window.unboundedPreceding, -1)
    form = played.select("player_id", "matchId", F.sum("minutes").over(earlier).alias("minutes"), F.sum("threat").over(earlier).alias("threat"))

    starters = rosters.filter(F.col("positionOrder") != SUBSTITUTE_ORDER).select("matchId", "team_id", "player_id").distinct()
    numbered = starters.join(matches.select("matchId", "team_id", "season", "match_no"), ["matchId", "team_id"])
    before = numbered.select("team_id", "season", "player_id", (F.col("match_no") + 1).alias("match_no"), F.lit(1).alias("returned"))
    each = numbered.join(form, ["player_id", "matchId"]).join(before, ["team_id", "season", "player_id", "match_no"], "left")
    lineups = each.groupBy("matchId", "team_id").agg(
        F.count("*").alias("starters"),
        F.sum("minutes").alias("minutes"),
        F.sum(F.when(F.col("minutes") > 0, 90 * F.col("threat") / F.col("minutes"))).alias("threat"),
        F.count("returned").alias("returned"),
    )
    return matches.join(lineups, ["matchId", "team_id"], "left").select(
        "matchId",
        "team_id",
        F.col("match_day").alias("match_date"),
        F.coalesce("starters", F.lit(0)).cast("bigint").alias("starters"),
        F.coalesce("minutes", F.lit(0)).cast("bigint").alias("prior_minutes"),
        F.coalesce("threat", F.lit(0.0)).alias("threat_per90"),
        F.when(F.col("match_no") > 1, F.coalesce("returned", F.lit(0))).cast("bigint").alias("returning_starters"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large; a large table joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def macro_positions(rosters: DataFrame, positions: DataFrame, default: str = "Default") -> DataFrame:
    """Map each roster position to its group; unknown or missing codes get the default row.

    The code is the position with one trailing 'R' or 'L' removed, matched
    exactly.  The lookup is a fixed-size table, broadcast after a size check;
    its default group is a single value read once.
    """
    lookup = positions.select("abbreviation", "macro_position")
    fallback_row = lookup.filter(F.col("abbreviation") == default).select("macro_position").first()
    fallback = F.lit(fallback_row[0] if fallback_row else None).cast("string")
    coded = rosters.select(
        "id", "position", F.regexp_replace("position", "[RL]$", "").alias("position_code")
    )
    joined = coded.join(
        broadcast_if_small(lookup), coded.position_code == lookup.abbreviation, "left"
    )
    return joined.select(
        "id", "position", "position_code", F.coalesce(F.col("macro_position"), fallback).alias("macro_position")
    )


def substitutions(rosters: DataFrame) -> DataFrame:
    """One row per substitution: who left, who came on, team, match and minute."""
    off = rosters.filter(F.col("roster_in") != 0).select(
        F.col("id").alias("off_id"),
        F.col("roster_in").alias("on_id"),
        "matchId",
        "team_id",
        F.col("player_id").alias("off_player_id"),
        F.col("time").alias("minute"),
    )
    on = rosters.select(F.col("id").alias("on_id"), F.col("player_id").alias("on_player_id"))
    out = off.join(on, "on_id", "left")
    return out.select("off_id", "on_id", "matchId", "team_id", "off_player_id", "on_player_id", "minute")


def normalize_name(text: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs of white space made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split())


@F.pandas_udf(T.StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def name_conflicts(rosters: DataFrame) -> DataFrame:
    """Players whose stored name varies, and whether normalising resolves it.

    Names are first reduced to distinct (player, text) pairs, so the Python
    normaliser sees each spelling once.
    """
    ship_package(rosters.sparkSession)
    pairs = rosters.select("player_id", "player").distinct()
    normed = pairs.withColumn("_norm", _normalize_names("player"))
    per_player = normed.groupBy("player_id").agg(
        F.array_sort(F.collect_set("player")).alias("names"),
        F.array_sort(F.collect_set("_norm")).alias("normalized_names"),
    )
    return per_player.filter(F.size("names") > 1).withColumn(
        "resolvable", F.size("normalized_names") == 1
    )
