"""Scalar column expressions: paths, dates, seasons, flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.schemas import PPDA_FLAT

# '<anything>/<league>/<team_id>-<team>.csv': league folder, digits before the
# first hyphen, and the rest of the file name.
PATH_PATTERN = r"^(?:.*/)?([^/]+)/([0-9]+)-([^/]+)\.csv$"
KICKOFF_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# English month abbreviations, day without leading zero, four-digit year.
ROSTER_DATE_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]? [0-9]{4}$"


def _path_part(path: Column, group: int) -> Column:
    return F.when(path.rlike(PATH_PATTERN), F.regexp_extract(path, PATH_PATTERN, group))


def league_from_path(path: Column) -> Column:
    """The folder that holds the team file."""
    return _path_part(path, 1)


def team_id_from_path(path: Column) -> Column:
    """Digits before the first hyphen of the file name, as a long; NULL where they don't fit one."""
    return _path_part(path, 2).try_cast("bigint")


def team_from_path(path: Column) -> Column:
    """The file name after its first hyphen, without ``.csv``; later hyphens stay."""
    return _path_part(path, 3)


def kickoff(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` into a zone-free timestamp, NULL when malformed."""
    return F.when(text.rlike(KICKOFF_PATTERN), text.try_cast("timestamp_ntz"))


def roster_date(text: Column) -> Column:
    """Parse ``Mon D YYYY`` (English month) into a date, NULL when malformed."""
    return F.when(text.rlike(ROSTER_DATE_PATTERN), F.try_to_date(text, "MMM d yyyy"))


def season_of(day: Column, start_month: int = 8) -> Column:
    """A season starts in ``start_month``: its year, else the year before."""
    return F.when(F.month(day) >= start_month, F.year(day)).otherwise(F.year(day) - 1).cast("int")


def home_flag(h_a: Column) -> Column:
    """1 for a home row, else 0, also when the side is missing."""
    return F.when(h_a == "h", 1).otherwise(0).cast("int")


def flip_side(h_a: Column) -> Column:
    """The other side of the match; NULL stays NULL."""
    return F.when(h_a == "h", "a").when(h_a == "a", "h")


def outcome_label(pts: Column) -> Column:
    """Points 0/1/3 become classes 0/1/2; anything above 2 is 2 and NULL stays NULL."""
    return F.when(pts > 2, 2).otherwise(pts).cast("int")


def result_from_margin(goals_for: Column, goals_against: Column, band: float = 0.5) -> Column:
    """'w' when the margin exceeds ``band``, 'l' when below ``-band``, else 'd'."""
    margin = goals_for - goals_against
    return F.when(margin > band, "w").when(margin < -band, "l").otherwise("d")


def flatten_ppda(df, keep_structs: bool = False):
    """Split the ``ppda`` and ``ppda_allowed`` structs into four double columns."""
    out = df.withColumns(
        {
            "ppda_att": F.col("ppda.att"),
            "ppda_def": F.col("ppda.def"),
            "ppda_allowed_att": F.col("ppda_allowed.att"),
            "ppda_allowed_def": F.col("ppda_allowed.def"),
        }
    )
    return out if keep_structs else out.drop("ppda", "ppda_allowed")


def nan_to_null(c: Column) -> Column:
    """Missing-value NaN becomes SQL NULL, so comparisons and sums skip it."""
    return F.when(~F.isnan(c), c)


__all__ = [
    "PPDA_FLAT",
    "flatten_ppda",
    "flip_side",
    "home_flag",
    "kickoff",
    "league_from_path",
    "nan_to_null",
    "outcome_label",
    "result_from_margin",
    "roster_date",
    "season_of",
    "team_from_path",
    "team_id_from_path",
]
