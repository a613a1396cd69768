"""Explicit schemas of the stored tables and of the typed rows built from them."""

from __future__ import annotations

from pyspark.sql import types as T

PPDA = T.StructType([T.StructField("att", T.DoubleType()), T.StructField("def", T.DoubleType())])

# Match figures of a team history row, in stored order.
MATCH_FIELDS = [
    ("h_a", T.StringType()),
    ("xG", T.DoubleType()),
    ("xGA", T.DoubleType()),
    ("npxG", T.DoubleType()),
    ("npxGA", T.DoubleType()),
    ("deep", T.DoubleType()),
    ("deep_allowed", T.DoubleType()),
    ("scored", T.IntegerType()),
    ("missed", T.IntegerType()),
    ("xpts", T.DoubleType()),
    ("result", T.StringType()),
    ("date", T.StringType()),
    ("wins", T.IntegerType()),
    ("draws", T.IntegerType()),
    ("loses", T.IntegerType()),
    ("pts", T.IntegerType()),
    ("npxGD", T.DoubleType()),
]

PPDA_FLAT = ["ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def"]

TEAM_MATCHES = T.StructType(
    [T.StructField("source_path", T.StringType())]
    + [T.StructField(n, t) for n, t in MATCH_FIELDS]
    + [T.StructField("ppda", PPDA), T.StructField("ppda_allowed", PPDA)]
)

ROSTER_FIELDS = [
    ("id", T.LongType()),
    ("goals", T.IntegerType()),
    ("own_goals", T.IntegerType()),
    ("shots", T.IntegerType()),
    ("xG", T.DoubleType()),
    ("time", T.IntegerType()),
    ("player_id", T.LongType()),
    ("team_id", T.LongType()),
    ("position", T.StringType()),
    ("player", T.StringType()),
    ("h_a", T.StringType()),
    ("yellow_card", T.IntegerType()),
    ("red_card", T.IntegerType()),
    ("roster_in", T.LongType()),
    ("roster_out", T.LongType()),
    ("key_passes", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("xA", T.DoubleType()),
    ("xGChain", T.DoubleType()),
    ("xGBuildup", T.DoubleType()),
    ("positionOrder", T.IntegerType()),
]

ROSTERS = T.StructType(
    [T.StructField(n, t) for n, t in ROSTER_FIELDS]
    + [
        T.StructField("date", T.StringType()),
        T.StructField("homeScore", T.IntegerType()),
        T.StructField("awayScore", T.IntegerType()),
        T.StructField("matchId", T.LongType()),
    ]
)

CRAWL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

PLAYER_SEASON_FIELDS = [
    ("id", T.LongType()),
    ("player_name", T.StringType()),
    ("games", T.IntegerType()),
    ("time", T.IntegerType()),
    ("goals", T.IntegerType()),
    ("xG", T.DoubleType()),
    ("assists", T.IntegerType()),
    ("xA", T.DoubleType()),
    ("shots", T.IntegerType()),
    ("key_passes", T.IntegerType()),
    ("yellow_cards", T.IntegerType()),
    ("red_cards", T.IntegerType()),
    ("position", T.StringType()),
    ("team_title", T.StringType()),
    ("npg", T.IntegerType()),
    ("npxG", T.DoubleType()),
    ("xGChain", T.DoubleType()),
    ("xGBuildup", T.DoubleType()),
]

PLAYER_SEASONS = T.StructType(
    [T.StructField("league", T.StringType()), T.StructField("season", T.IntegerType())]
    + [T.StructField(n, t) for n, t in PLAYER_SEASON_FIELDS]
)

FIXTURES = T.StructType(
    [
        T.StructField("fixture_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("kickoff", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("away_team", T.StringType()),
    ]
)

POSITIONS = T.StructType(
    [T.StructField("abbreviation", T.StringType()), T.StructField("macro_position", T.StringType())]
)

TABLES = {
    "team_matches": TEAM_MATCHES,
    "rosters": ROSTERS,
    "crawl_pages": CRAWL_PAGES,
    "player_seasons": PLAYER_SEASONS,
    "fixtures": FIXTURES,
    "positions": POSITIONS,
}
