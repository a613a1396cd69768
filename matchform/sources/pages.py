"""Extraction from fetched web pages, as Spark jobs over a ``crawl_pages`` table.

League pages embed ``teamsData`` (team histories) and ``playersData`` (player
season records); match pages embed ``rostersData`` and show a header, a
breadcrumb and two roster blocks.  Embedded data is a JavaScript string
literal passed to ``JSON.parse``; inside it quotes and backslashes are written
as ``\\xNN`` escapes.  Everything here is regular-expression and JSON work
inside the JVM; only HTML character references go through a small Python
helper.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.schemas import MATCH_FIELDS, PLAYER_SEASON_FIELDS, ROSTER_FIELDS
from matchform.session import ship_package

LEAGUE_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/league/([^/?#]+)/([0-9]+)/?$"
MATCH_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/match/([0-9]+)/?$"
PAGE_VARIABLES = ("teamsData", "playersData", "rostersData")


def url_kind(url: Column) -> Column:
    """'league' or 'match' by the url path, else 'other'."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+(/[^?#]*)", 1)
    return (
        F.when(path.startswith("/league/"), "league")
        .when(path.startswith("/match/"), "match")
        .otherwise("other")
    )


def league_of_url(url: Column) -> Column:
    """The percent-decoded league of a league url; a literal '+' stays '+'."""
    raw = F.regexp_extract(url, LEAGUE_URL, 1)
    return F.when(url.rlike(LEAGUE_URL), F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))


def season_of_url(url: Column) -> Column:
    return F.when(url.rlike(LEAGUE_URL), F.regexp_extract(url, LEAGUE_URL, 2).cast("int"))


def match_of_url(url: Column) -> Column:
    return F.when(url.rlike(MATCH_URL), F.regexp_extract(url, MATCH_URL, 1).try_cast("bigint"))


def decode_hex_escapes(text: Column) -> Column:
    """Replace every ``\\xNN`` with the character of code NN and change nothing else.

    Other backslashes are doubled, quotes escaped and ``\\xNN`` rewritten as
    ``\\u00NN``, so that reading the result as one JSON string undoes exactly
    the ``\\xNN`` escapes.
    """
    kept = F.regexp_replace(text, r"\\(?!x[0-9A-Fa-f]{2})", r"\\\\")
    quoted = F.regexp_replace(kept, '"', r'\\"')
    as_json = F.regexp_replace(quoted, r"\\x([0-9A-Fa-f]{2})", r"\\u00$1")
    literal = F.concat(F.lit('["'), as_json, F.lit('"]'))
    opts = {"allowUnquotedControlChars": "true", "maxStringLen": str(2**31 - 1)}  # pages can be of any length
    return F.from_json(literal, T.ArrayType(T.StringType()), opts)[0]


def _assignment(variable: str) -> str:
    """The pattern of ``var <variable> = JSON.parse('...');``, whose group is the text inside."""
    return rf"(?s)var\s+{variable}\s*=\s*JSON\.parse\('(.*?)'\);"


def script_payload(html: Column, variable: str) -> Column:
    """The decoded text inside ``JSON.parse('...')`` assigned to ``var <variable>``.

    The text runs from the opening quote to the next ``');``; NULL when the
    page has no such assignment.
    """
    pattern = _assignment(variable)
    found = html.rlike(pattern)
    return F.when(found, decode_hex_escapes(F.regexp_extract(html, pattern, 1)))


def json_type(text: Column) -> Column:
    """'object', 'array' or 'value' for text that is JSON from end to end, else NULL.

    The text is read as the first of two elements of an array, which holds only
    where nothing is missing and nothing follows.
    """
    opts = {"maxStringLen": str(2**31 - 1)}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"the end"]')), T.ArrayType(T.StringType()), opts)
    whole = (F.size(both) == 2) & (F.get(both, F.lit(1)) == "the end")
    first = F.left(F.ltrim(text), F.lit(1))
    return F.when(whole, F.when(first == "{", "object").when(first == "[", "array").otherwise("value"))


def with_payload(pages: DataFrame, variable: str) -> DataFrame:
    """(page_id, url, payload) of every page; pages that have a ``payload`` already stay as they are."""
    if "payload" in pages.columns:
        return pages
    return pages.select("page_id", "url", script_payload(F.col("html"), variable).alias("payload"))


def payloads(pages: DataFrame, variable: str) -> DataFrame:
    """(page_id, url, payload) for every page holding ``variable``, all fetches kept."""
    return with_payload(pages, variable).filter(F.col("payload").isNotNull())


def ok_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Pages fetched with status 200 whose url is of ``kind`` ('league' or 'match')."""
    pattern = LEAGUE_URL if kind == "league" else MATCH_URL
    return pages.filter((F.col("status") == 200) & F.col("url").rlike(pattern) & F.col("html").isNotNull())


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Keep each url's latest fetch (latest ``fetched_at``, then largest ``page_id``)."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")


# ---------------------------------------------------------------- JSON shapes

def _all_strings(fields) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in fields])


_PPDA_TEXT = _all_strings(["att", "def"])
_HISTORY = T.StructType(
    [T.StructField(n, T.StringType()) for n, _ in MATCH_FIELDS]
    + [T.StructField("ppda", _PPDA_TEXT), T.StructField("ppda_allowed", _PPDA_TEXT)]
)
TEAMS_DATA = T.MapType(
    T.StringType(),
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("history", T.ArrayType(_HISTORY)),
        ]
    ),
)
PLAYERS_DATA = T.ArrayType(_all_strings([n for n, _ in PLAYER_SEASON_FIELDS]))
_ROSTER_PLAYER = _all_strings([n for n, _ in ROSTER_FIELDS])
_ROSTER_SIDES = _all_strings(["h", "a"])


def _typed(name: str, kind: T.DataType) -> Column:
    """Text to the column type; text that does not convert gives NULL."""
    if isinstance(kind, T.StringType):
        return F.col(name)
    return F.col(name).try_cast(kind)


class Parsed:
    """Rows extracted from pages, the pages whose payload did not parse, and
    the parsed pages both are derived from (persist it to parse only once)."""

    def __init__(self, rows: DataFrame, rejects: DataFrame, parsed: DataFrame):
        self.rows = rows
        self.rejects = rejects
        self.parsed = parsed


def _parse(pages: DataFrame, variable: str, schema: T.DataType) -> tuple[DataFrame, DataFrame, DataFrame]:
    found = payloads(pages, variable)
    # A malformed object reads as an object of NULLs; only the text kept beside it tells.
    whole = T.StructType([*schema.fields, T.StructField("_malformed", T.StringType())]) if isinstance(schema, T.StructType) else schema
    parsed = found.select("page_id", "url", F.from_json("payload", whole, {"columnNameOfCorruptRecord": "_malformed"}).alias("_json"))
    if whole is not schema:
        parsed = parsed.withColumn("_json", F.when(F.col("_json._malformed").isNull(), F.col("_json")))
    rejects = parsed.filter(F.col("_json").isNull()).select(
        "page_id", "url", F.lit(f"malformed {variable}").alias("reason")
    )
    return parsed.filter(F.col("_json").isNotNull()), rejects, parsed


def missing_payload(pages: DataFrame, variable: str) -> DataFrame:
    """Pages that do not hold ``variable`` at all, as rejects."""
    return with_payload(pages, variable).filter(F.col("payload").isNull()).select(
        "page_id", "url", F.lit(f"missing {variable}").alias("reason")
    )


def team_history_rows(pages: DataFrame) -> Parsed:
    """One row per league page and team history element, with typed match fields.

    ``pages`` are league pages; every fetch is kept.  The four pressing
    columns are NULL when their object is NULL.
    """
    parsed, rejects, source = _parse(pages, "teamsData", TEAMS_DATA)
    teams = parsed.select(
        "page_id",
        league_of_url(F.col("url")).alias("league"),
        season_of_url(F.col("url")).alias("season"),
        F.explode(F.map_values("_json")).alias("t"),
    )
    hist = teams.select(
        "page_id",
        F.col("t.id").try_cast("bigint").alias("team_id"),
        F.col("t.title").alias("team"),
        "league",
        "season",
        F.explode(F.coalesce(F.col("t.history"), F.array())).alias("m"),
    ).select("page_id", "team_id", "team", "league", "season", "m.*")
    cols = [_typed(n, k).alias(n) for n, k in MATCH_FIELDS]
    ppda = [
        F.col("ppda.att").try_cast("double").alias("ppda_att"),
        F.col("ppda.def").try_cast("double").alias("ppda_def"),
        F.col("ppda_allowed.att").try_cast("double").alias("ppda_allowed_att"),
        F.col("ppda_allowed.def").try_cast("double").alias("ppda_allowed_def"),
    ]
    rows = hist.select("page_id", "team_id", "team", "league", "season", *cols, *ppda)
    return Parsed(rows, rejects, source)


def player_season_rows(pages: DataFrame) -> Parsed:
    """One row per league page and ``playersData`` record, fields typed from text."""
    parsed, rejects, source = _parse(pages, "playersData", PLAYERS_DATA)
    recs = parsed.select(
        "page_id",
        league_of_url(F.col("url")).alias("league"),
        season_of_url(F.col("url")).alias("season"),
        F.explode("_json").alias("p"),
    ).select("page_id", "league", "season", "p.*")
    cols = [_typed(n, k).alias(n) for n, k in PLAYER_SEASON_FIELDS]
    return Parsed(recs.select("page_id", "league", "season", *cols), rejects, source)


def _side_players(text: Column) -> Column:
    """Player objects of one side; an empty side is written as an object or as an array."""
    by_id = F.map_values(F.from_json(text, T.MapType(T.StringType(), _ROSTER_PLAYER)))
    return F.coalesce(by_id, F.when(F.ltrim(text).startswith("["), F.from_json(text, T.ArrayType(_ROSTER_PLAYER))), F.array())


def match_rosters(pages: DataFrame, **others: Column) -> DataFrame:
    """``page_id``, ``url`` and all ``players`` of every page that holds ``rostersData``.

    Players are typed, home side first.  They are NULL where the payload is no
    JSON, and an empty array where the page shows no players.  ``others`` are
    further columns taken from the same page.
    """
    # Exploding what was found drops the other pages without a second search, as a filter would need.
    texts = F.slice(F.regexp_extract_all("html", F.lit(_assignment("rostersData")), F.lit(1)), 1, 1)
    found = pages.select("page_id", "url", *[c.alias(n) for n, c in others.items()], F.explode(texts).alias("_text"))
    decoded = found.withColumn("payload", decode_hex_escapes(F.col("_text")))
    sides = decoded.withColumn("_sides", F.from_json("payload", _ROSTER_SIDES))
    players = F.concat(_side_players(F.col("_sides.h")), _side_players(F.col("_sides.a")))
    typed = F.transform(players, lambda p: F.struct(*[(p[n] if k.typeName() == "string" else p[n].try_cast(k)).alias(n) for n, k in ROSTER_FIELDS]))
    return sides.select("page_id", "url", F.when(json_type(F.col("payload")).isNotNull(), typed).alias("players"), *others)


def match_roster_rows(pages: DataFrame) -> Parsed:
    """One row per match page and player object of the home and away rosters."""
    parsed = match_rosters(pages)
    rejects = parsed.filter(F.col("players").isNull()).select("page_id", "url", F.lit("malformed rostersData").alias("reason"))
    each = parsed.select("page_id", match_of_url(F.col("url")).alias("matchId"), F.explode("players").alias("p"))
    return Parsed(each.select("page_id", "p.*", "matchId"), rejects, parsed)


# ---------------------------------------------------------------- HTML parts

_BREADCRUMB = r'(?s)<ul class="breadcrumb">(.*?)</ul>'
_HEADER = r'(?s)<div class="header-wrapper">(.*?)</div>'
_SCORE = r"^\s*(\S+)\s*-\s*(\S+)\s*$"
_LABEL = (
    r'(?s)<label class="player" data-id="([0-9]+)">\s*'
    r'<span class="player-name">(.*?)</span>\s*'
    r'<span class="player-position">(.*?)</span>\s*'
    r'<span class="player-time">(.*?)</span>\s*</label>'
)


def _strip_tags(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"<[^>]*>", ""))


@F.pandas_udf(T.StringType())
def unescape_html(text: pd.Series) -> pd.Series:
    """Decode HTML character references such as ``&amp;`` and ``&#233;``."""
    return text.map(lambda s: None if s is None else _html.unescape(s))


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def date_shown(html: Column) -> Column:
    """The text of the last breadcrumb item of a match page; NULL without a header."""
    crumbs = F.regexp_extract_all(F.regexp_extract(html, _BREADCRUMB, 1), F.lit(r"(?s)<li[^>]*>(.*?)</li>"), 1)
    return F.when(html.rlike(_HEADER), _strip_tags(F.try_element_at(crumbs, F.lit(-1))))


def score_shown(html: Column) -> Column:
    """The text of the first span in the header of a match page."""
    return _strip_tags(F.regexp_extract(F.regexp_extract(html, _HEADER, 1), r"(?s)<span[^>]*>(.*?)</span>", 1))


def goals_shown(score: Column, side: int) -> Column:
    """Goals of the home (1) or away side (2) in a score text."""
    return _whole_number(F.regexp_extract(score, _SCORE, side))


def match_headers(pages: DataFrame) -> DataFrame:
    """Date, team names and final score from a match page's header and breadcrumb."""
    ship_package(pages.sparkSession)
    html = F.col("html")
    header = F.regexp_extract(html, _HEADER, 1)
    links = F.regexp_extract_all(header, F.lit(r"(?s)<a[^>]*>(.*?)</a>"), 1)
    out = pages.filter(html.rlike(_HEADER)).select(
        "page_id",
        match_of_url(F.col("url")).alias("matchId"),
        date_shown(html).alias("_date"),
        unescape_html(_strip_tags(F.try_element_at(links, F.lit(1)))).alias("home_team"),
        unescape_html(_strip_tags(F.try_element_at(links, F.lit(2)))).alias("away_team"),
        score_shown(html).alias("_score"),
    )
    return out.select(
        "page_id",
        "matchId",
        F.col("_date").alias("date_text"),
        F.try_to_date(F.col("_date"), "MMM d yyyy").alias("match_date"),
        "home_team",
        "away_team",
        goals_shown(F.col("_score"), 1).alias("home_goals"),
        goals_shown(F.col("_score"), 2).alias("away_goals"),
    )


def lineups(pages: DataFrame) -> DataFrame:
    """One row per player label in the home ('h') and away ('a') roster blocks."""
    ship_package(pages.sparkSession)
    sides = []
    for side, css in (("h", "roster-home"), ("a", "roster-away")):
        block = F.regexp_extract("html", rf'(?s)<div class="roster {css}">(.*?)</div>', 1)
        parts = [F.regexp_extract_all(block, F.lit(_LABEL), i) for i in (1, 2, 3, 4)]
        sides.append(
            pages.select(
                "page_id",
                match_of_url(F.col("url")).alias("matchId"),
                F.lit(side).alias("side"),
                F.posexplode(F.arrays_zip(*parts)).alias("pos", "l"),
            )
        )
    labels = sides[0].unionByName(sides[1])
    fields = labels.select("page_id", "matchId", "side", "pos", F.col("l.*"))
    first, second, third, fourth = fields.columns[4:8]
    return fields.select(
        "page_id",
        "matchId",
        "side",
        F.col(first).try_cast("bigint").alias("player_id"),
        unescape_html(F.col(second)).alias("player_name"),
        unescape_html(F.col(third)).alias("position"),
        F.regexp_extract(unescape_html(F.col(fourth)), r"^\s*([0-9]+)", 1).try_cast("int").alias("minutes"),
        (F.col("pos") + 1).cast("int").alias("slot"),
    )
