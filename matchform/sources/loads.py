"""Typed loads of the stored team histories and rosters.

Team history rows are stored one file per team, so the team id, team name and
league live in the file path; the loaders move them into columns, parse the
kick-off text, derive the season and flatten the pressing structs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions import columns as C
from matchform.schemas import MATCH_FIELDS, PPDA_FLAT, ROSTER_FIELDS

MATCH_COLUMNS = [n for n, _ in MATCH_FIELDS]
MATCH_FIELDS_SCHEMA = [T.StructField(n, t) for n, t in MATCH_FIELDS]

TEAM_MATCH_COLUMNS = [
    "team_id",
    "team",
    "league",
    "h_a_boolean",
    "datetime",
    "match_date",
    "season",
    *MATCH_COLUMNS,
    *PPDA_FLAT,
]

ROSTER_COLUMNS = [n for n, _ in ROSTER_FIELDS] + ["date", "homeScore", "awayScore", "matchId"]


class Loaded(NamedTuple):
    """Typed rows, and the input rows that could not be typed."""

    rows: DataFrame
    rejects: DataFrame


def _typed_team_columns(df: DataFrame) -> DataFrame:
    path = F.col("source_path")
    out = C.flatten_ppda(df, keep_structs=True).withColumns(
        {
            "team_id": C.team_id_from_path(path),
            "team": C.team_from_path(path),
            "league": C.league_from_path(path),
            "h_a_boolean": C.home_flag(F.col("h_a")),
            "datetime": C.kickoff(F.col("date")),
        }
    )
    return out.withColumns(
        {"match_date": F.to_date("datetime"), "season": C.season_of(F.col("datetime"))}
    )


def load_team_matches(team_matches: DataFrame) -> Loaded:
    """Type every stored team history row; exact copies are kept.

    Rows whose file name is not ``<digits>-<name>.csv`` or whose date is not
    ``YYYY-MM-DD HH:MM:SS`` go to ``rejects`` with a reason, unchanged.
    """
    typed = _typed_team_columns(team_matches)
    bad_path = F.col("team_id").isNull()
    bad_date = F.col("datetime").isNull()
    rows = typed.filter(~bad_path & ~bad_date).select(*TEAM_MATCH_COLUMNS)
    rejects = (
        typed.filter(bad_path | bad_date)
        .withColumn(
            "reasons",
            F.array_compact(
                F.array(F.when(bad_path, F.lit("bad_path")), F.when(bad_date, F.lit("bad_date")))
            ),
        )
        .select(*team_matches.columns, "reasons")
    )
    return Loaded(rows, rejects)


def team_rows(team_matches: DataFrame, keep_path: bool = False) -> DataFrame:
    """Distinct stored rows (copies once), typed; unparseable rows are left out."""
    rows = _typed_team_columns(team_matches.distinct()).filter(
        F.col("team_id").isNotNull() & F.col("datetime").isNotNull()
    )
    cols = TEAM_MATCH_COLUMNS + (["source_path"] if keep_path else [])
    return rows.select(*cols)


def load_rosters(rosters: DataFrame) -> Loaded:
    """One row per roster id with its typed ``match_date``.

    Rows that share an id are exact copies of one fetch, so keeping one per
    id is the same as a full-row distinct but shuffles only the id.  Every
    id is kept; ``match_date`` is NULL when the date is not ``Mon D YYYY``,
    and ``rejects`` lists those rows.
    """
    typed = rosters.dropDuplicates(["id"]).withColumn("match_date", C.roster_date(F.col("date")))
    rows = typed.select(*ROSTER_COLUMNS, "match_date")
    return Loaded(rows, rows.filter(F.col("match_date").isNull()))


def repeated_roster_rows(rosters: DataFrame) -> DataFrame:
    """One row: stored rows, distinct ids and the repeated rows a load removes."""
    return rosters.agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    ).withColumn("removed_rows", F.col("stored_rows") - F.col("distinct_ids"))
