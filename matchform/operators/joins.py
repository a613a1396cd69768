"""Match keys from the rosters, match ids for team rows, and opponent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roster_match_keys(rosters: DataFrame) -> DataFrame:
    """One row per (matchId, team_id) with the match's earliest roster date.

    ``rosters`` needs ``matchId``, ``team_id`` and a typed ``match_date``.
    Copies do not matter: a minimum and a set of pairs ignore them.  The
    first aggregation is partial per task, so a team with many rows never
    reaches one task; the second groups at most a handful of rows per match.
    """
    pairs = rosters.groupBy("matchId", "team_id").agg(F.min("match_date").alias("_first"))
    w = Window.partitionBy("matchId")
    return pairs.select(
        "matchId", "team_id", F.min("_first").over(w).alias("match_date")
    )


def match_ids_by_team_day(keys: DataFrame) -> DataFrame:
    """The largest roster match id per (team_id, match_date)."""
    return (
        keys.filter(F.col("match_date").isNotNull())
        .groupBy("team_id", "match_date")
        .agg(F.max("matchId").alias("matchId"))
    )


def attach_match_id(team_rows: DataFrame, rosters: DataFrame) -> DataFrame:
    """Give each team row the roster match id of the same team and day.

    Left join against one row per (team_id, match_date), so team rows are
    never multiplied or dropped; rows without a roster match get NULL.
    """
    ids = match_ids_by_team_day(roster_match_keys(rosters))
    return team_rows.join(ids, ["team_id", "match_date"], "left")


def opponent_values(
    df: DataFrame,
    columns: Mapping[str, str],
    pair: str = "matchId",
    order: Sequence[str] = ("team_id", "h_a"),
) -> DataFrame:
    """Copy ``columns`` (source -> output name) from the other row of the pair.

    A value is copied only when exactly two rows share a non-NULL ``pair``
    key; otherwise the outputs are NULL.  Rows with a NULL key are spread
    over their own groups by a hash of the row, so they never pile up in one
    partition, and they can never be paired.
    """
    spread = "xxhash64(" + ", ".join(f"`{c}`" for c in df.columns) + ")"
    part = f"`{pair}` IS NULL, coalesce(`{pair}`, {spread})"
    w = f"PARTITION BY {part} ORDER BY {', '.join(f'`{c}`' for c in order)}"
    size = f"count(1) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    first = f"row_number() OVER ({w}) = 1"
    copied = [
        f"CASE WHEN `{pair}` IS NOT NULL AND {size} = 2 THEN (CASE WHEN {first} THEN lead(`{src}`) OVER ({w}) "
        f"ELSE lag(`{src}`) OVER ({w}) END) END AS `{out}`"
        for src, out in columns.items()
    ]
    return df.selectExpr("*", *copied)
