"""Data checks: quarantine suspicious rows, reconcile scores with player goals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import columns as C

# Position codes a roster row may carry.
KNOWN_POSITIONS = [
    "GK", "DR", "DC", "DL", "DMR", "DMC", "DML", "MR", "MC", "ML",
    "AMR", "AMC", "AML", "FWR", "FW", "FWL", "Sub",
]
MAX_MINUTES = 130
FILE_NAME = r"^[0-9]+-.+\.csv$"


def _reasons(*checks: tuple[str, F.Column]) -> F.Column:
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def _outcome(scored: F.Column, missed: F.Column, win, draw, loss) -> F.Column:
    return F.when(scored > missed, win).when(scored == missed, draw).when(scored < missed, loss)


def team_match_checks(team_matches: DataFrame) -> DataFrame:
    """Every distinct stored team row with its copy count and the rules it breaks."""
    rows = team_matches.groupBy(*team_matches.columns).agg(F.count(F.lit(1)).alias("copies"))
    s, m = F.col("scored"), F.col("missed")
    name = F.element_at(F.split("source_path", "/"), -1)
    flags_ok = (
        (F.col("wins") == _outcome(s, m, 1, 0, 0))
        & (F.col("draws") == _outcome(s, m, 0, 1, 0))
        & (F.col("loses") == _outcome(s, m, 0, 0, 1))
    )
    reasons = _reasons(
        ("duplicate", F.col("copies") > 1),
        ("bad_path", ~F.coalesce(name.rlike(FILE_NAME), F.lit(False))),
        ("bad_date", C.kickoff(F.col("date")).isNull()),
        ("bad_side", ~F.coalesce(F.col("h_a").isin("h", "a"), F.lit(False))),
        ("result_mismatch", ~F.coalesce(F.col("result") == _outcome(s, m, "w", "d", "l"), F.lit(False))),
        ("points_mismatch", ~F.coalesce(F.col("pts") == _outcome(s, m, 3, 1, 0), F.lit(False))),
        ("flags_mismatch", ~F.coalesce(flags_ok, F.lit(False))),
    )
    return rows.withColumn("reasons", reasons)


def dangling_links(rosters: DataFrame) -> DataFrame:
    """``id`` and a true ``dangling`` for every substitution link to an id that no row of its match has.

    Only ids travel between tasks here, whatever else the rows hold.
    """
    links = F.struct("matchId", "roster_in", "roster_out")
    one = rosters.groupBy("id").agg(F.first(links).alias("l")).select("id", "l.*")
    linked = one.select("id", "matchId", F.explode(F.array("roster_in", "roster_out")).alias("_linked")).filter("_linked != 0")
    known = one.select("matchId", F.col("id").alias("_linked"))
    return linked.join(known, ["matchId", "_linked"], "left_anti").select("id", F.lit(True).alias("dangling"))


def roster_checks(rosters: DataFrame) -> DataFrame:
    """One row per roster id with its copy count and the rules it breaks.

    Rows sharing an id are copies, so one row per id represents them.  A
    substitution link dangles when no row of the same match has the linked id.
    """
    marked = rosters.select(F.struct(*rosters.columns).alias("r"), "id").unionByName(dangling_links(rosters), allowMissingColumns=True)
    linked = marked.groupBy("id").agg(
        F.count("r").alias("copies"), F.first("r", ignorenulls=True).alias("r"), F.max("dangling").alias("_dangling")
    ).select("copies", "r.*", "_dangling")
    reasons = _reasons(
        ("duplicate", F.col("copies") > 1),
        ("bad_date", C.roster_date(F.col("date")).isNull()),
        ("bad_side", ~F.coalesce(F.col("h_a").isin("h", "a"), F.lit(False))),
        ("bad_minutes", (F.col("time") < 0) | (F.col("time") > MAX_MINUTES)),
        ("goals_over_shots", F.col("goals") > F.col("shots")),
        ("unknown_position", ~F.coalesce(F.col("position").isin(*KNOWN_POSITIONS), F.lit(False))),
        ("dangling_substitution", F.col("_dangling")),
    )
    return linked.withColumn("reasons", reasons).select(*rosters.columns, "copies", "reasons")


def score_checks(rosters: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Matches whose score disagrees with player goals, or without a home history row.

    ``rosters`` are distinct roster rows with ``match_date``; ``team_rows``
    are typed team rows.  A side's goals are its players' goals plus the
    other side's own goals.
    """
    h, a = F.col("h_a") == "h", F.col("h_a") == "a"
    per_match = rosters.groupBy("matchId").agg(
        F.max("homeScore").alias("homeScore"),
        F.max("awayScore").alias("awayScore"),
        (F.coalesce(F.sum(F.when(h, F.col("goals"))), F.lit(0)) + F.coalesce(F.sum(F.when(a, F.col("own_goals"))), F.lit(0)))
        .cast("bigint")
        .alias("roster_home_goals"),
        (F.coalesce(F.sum(F.when(a, F.col("goals"))), F.lit(0)) + F.coalesce(F.sum(F.when(h, F.col("own_goals"))), F.lit(0)))
        .cast("bigint")
        .alias("roster_away_goals"),
        F.max(F.when(h, F.col("team_id"))).alias("_home"),
        F.min("match_date").alias("_day"),
    )
    homes = team_rows.filter(F.col("h_a") == "h").select(
        F.col("team_id").alias("_home"), F.col("match_date").alias("_day"), F.lit(True).alias("_has")
    ).distinct()
    joined = per_match.join(homes, ["_home", "_day"], "left")
    mismatch = (F.col("homeScore") != F.col("roster_home_goals")) | (F.col("awayScore") != F.col("roster_away_goals"))
    reasons = _reasons(("score_mismatch", mismatch), ("no_history", F.col("_has").isNull()))
    out = joined.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
    return out.select("matchId", "homeScore", "awayScore", "roster_home_goals", "roster_away_goals", "reasons")


# Summed fields of a stored player season, and the match row's column of each.
SUMMED = {c: c for c in ("time", "goals", "assists", "shots", "key_passes", "xG", "xA", "xGChain", "xGBuildup")}
SUMMED |= {"yellow_cards": "yellow_card", "red_cards": "red_card"}


def league_matches(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Leagues and season of each match: those where all of its teams have a history row that day.

    A cup match between two leagues belongs to none of them, and a day on which a
    team plays in two leagues doesn't count its matches twice.
    """
    sides = rosters.groupBy("matchId", "team_id").agg(F.min("match_date").alias("day"))
    sides = sides.groupBy("matchId").agg(F.min("day").alias("match_date"), F.collect_set("team_id").alias("sides"))
    played = teams.select("team_id", "match_date", "league").distinct()
    found = sides.withColumn("team_id", F.explode("sides")).join(played, ["team_id", "match_date"])
    found = found.groupBy("matchId", "league", "match_date").agg(
        F.count(F.lit(1)).alias("found"), F.first(F.size("sides")).alias("needed")
    )
    return found.filter("found = needed").select("matchId", "league", C.season_of(F.col("match_date")).alias("season"))


def compare_player_seasons(stored: DataFrame, rosters: DataFrame, teams: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    """Every field of a player's league season that differs between its stored row and its match rows.

    Only stored league seasons are compared.  A player found on one side alone
    gets a row for every field, with status ``not_stored`` or ``not_rebuilt``.
    """
    keys, fields = ["league", "season", "id"], ["games", *SUMMED]
    seasons = stored.select("league", "season").distinct()
    counted = league_matches(rosters, teams).join(seasons, ["league", "season"], "left_semi")
    totals = [F.count(F.lit(1)).cast("double").alias("_games")]
    totals += [F.coalesce(F.sum(own), F.lit(0)).cast("double").alias(f"_{c}") for c, own in SUMMED.items()]
    rebuilt = rosters.join(counted, "matchId").groupBy("league", "season", F.col("player_id").alias("id")).agg(*totals)
    rebuilt = rebuilt.withColumn("_rebuilt", F.lit(True))
    kept = stored.dropDuplicates(keys).select(*keys, "player_name", *fields, F.lit(True).alias("_stored"))
    pairs = [
        F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("stored"), F.col(f"_{c}").alias("rebuilt"))
        for c in fields
    ]
    status = F.when(F.col("_stored").isNull(), "not_stored").when(F.col("_rebuilt").isNull(), "not_rebuilt")
    both = kept.join(rebuilt, keys, "full").withColumn("status", status.otherwise("differs"))
    rows = both.select(*keys, "player_name", F.inline(F.array(*pairs)), "status")
    same = F.coalesce(F.abs(F.col("stored") - F.col("rebuilt")) <= tolerance, F.lit(False))
    return rows.select(*keys, "player_name", "field", "stored", "rebuilt", "status").filter(~same)
