"""The match feature table: season-to-date, recent-form and opponent features.

Features of a row use only strictly earlier matches of the same team and
season, so a match's own result never leaks into its features.  The opponent
columns copy the other row of the same match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.joins import opponent_values
from matchform.operators.windows import RunningSpec, month_block, order_sql, running

# Source column -> season-to-date total.
TOTALS = {
    "pts": "season_points",
    "scored": "scored_goals_season",
    "missed": "missed_goals_season",
}
# Source column -> season-to-date average (sum of non-null / earlier rows).
AVERAGES = {
    "pts": "avg_season_points",
    "scored": "avg_scored_goals_season",
    "missed": "avg_missed_goals_season",
    "xG": "avg_xG_season",
    "xGA": "avg_xGA_season",
    "ppda_att": "avg_ppda_att",
    "ppda_def": "avg_ppda_def",
    "ppda_allowed_att": "avg_ppda_allowed_att",
    "ppda_allowed_def": "avg_ppda_allowed_def",
    "deep": "avg_deep",
    "deep_allowed": "avg_deep_allowed",
}
# Source column -> recent form (sum of the last n earlier rows / n).
FORM = {
    "pts": "avgn_points",
    "scored": "avgn_scored_goals",
    "missed": "avgn_missed_goals",
}
# The 17 features, in table order.
FEATURES = [
    "season_points",
    "avg_season_points",
    "scored_goals_season",
    "avg_scored_goals_season",
    "missed_goals_season",
    "avg_missed_goals_season",
    "avg_xG_season",
    "avg_xGA_season",
    "avgn_points",
    "avgn_scored_goals",
    "avgn_missed_goals",
    "avg_ppda_att",
    "avg_ppda_def",
    "avg_ppda_allowed_att",
    "avg_ppda_allowed_def",
    "avg_deep",
    "avg_deep_allowed",
]
# Features that also get the opponent's value as '<name>_adv', in table order.
OPPONENT_FEATURES = [
    "season_points",
    "scored_goals_season",
    "missed_goals_season",
    "avg_ppda_att",
    "avg_ppda_def",
    "avg_ppda_allowed_att",
    "avg_ppda_allowed_def",
    "avg_deep",
    "avg_deep_allowed",
    "avgn_scored_goals",
    "avgn_points",
    "avgn_missed_goals",
]
BASE_COLUMNS = [
    "team_id", "team", "league", "season", "datetime", "match_date", "h_a_boolean", "matchId",
    "h_a", "xG", "xGA", "npxG", "npxGA", "deep", "deep_allowed", "scored", "missed", "xpts",
    "result", "wins", "draws", "loses", "pts", "npxGD",
    "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def",
]
FEATURE_COLUMNS = BASE_COLUMNS + FEATURES + [f"{c}_adv" for c in OPPONENT_FEATURES]

SEASON = ("team_id", "season")


# Rows that tie on every ordering key are distinct rows that differ only in
# other figures; these columns break such ties the same way on every run.
TIEBREAK = [
    "xG", "xGA", "npxG", "npxGA", "deep", "deep_allowed", "xpts", "result", "pts", "npxGD",
    "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def", "team", "league",
]


def _with_tiebreak(keys: list[str], used: set[str]) -> list[str]:
    # One struct key: compared field by field, NULL first, like listing the
    # fields as separate keys, but lighter for the planner.
    rest = ", ".join(f"`{c}`" for c in TIEBREAK if c not in used)
    return keys + [f"struct({rest}) ASC NULLS FIRST"]


def feature_order() -> list[str]:
    """Order inside a team season: kick-off, match id (NULL last), then the row's own figures."""
    keys = [
        order_sql("datetime"),
        order_sql("matchId", nulls_last=True),
        order_sql("h_a"),
        order_sql("scored"),
        order_sql("missed"),
    ]
    return _with_tiebreak(keys, set())


def history_order(keys=("datetime", "h_a", "scored", "missed", "xG")) -> list[str]:
    """Order used where no match id is known: kick-off, then side, goals and xG."""
    return _with_tiebreak([order_sql(c) for c in keys], set(keys))


def season_features(
    rows: DataFrame,
    order: Sequence[str],
    n: int = 3,
    blocked: bool = True,
    totals: dict | None = None,
    averages: dict | None = None,
    form: dict | None = None,
) -> DataFrame:
    """Add pre-match totals, averages and form columns to team rows.

    All values come from strictly earlier rows of the row's (team_id, season)
    in ``order``; a season's first row gets 0.  Averages divide the sum of
    non-null values by the number of earlier rows; form divides the sum of
    the last ``n`` earlier rows by ``n`` even when fewer exist.
    """
    totals = TOTALS if totals is None else totals
    averages = AVERAGES if averages is None else averages
    form = FORM if form is None else form
    sums = list(dict.fromkeys([*totals, *averages]))
    ranges = "datetime" if blocked else None
    spec = RunningSpec(group=SEASON, order=list(order), sums=sums, lasts=list(form), n=n, ranges=ranges)
    out = running(rows, spec)
    p = spec.prefix
    before = f"{p}before"
    exprs = [f"CAST({p}sum_{c} AS BIGINT) AS `{name}`" for c, name in totals.items()]
    exprs += [
        f"CASE WHEN {before} > 0 THEN CAST({p}sum_{c} AS DOUBLE) / {before} ELSE 0.0D END AS `{name}`"
        for c, name in averages.items()
    ]
    exprs += [f"CAST({p}last_{c} AS DOUBLE) / {float(n)}D AS `{name}`" for c, name in form.items()]
    internal = {f"{p}sum_{c}" for c in sums} | {f"{p}last_{c}" for c in form}
    internal |= {before, f"{p}position"}
    kept = [f"`{c}`" for c in out.columns if c not in internal]
    return out.selectExpr(*kept, *exprs)


def with_opponent_features(df: DataFrame, features: Sequence[str] = OPPONENT_FEATURES) -> DataFrame:
    """Add '<feature>_adv' from the other row of the same match (NULL unless exactly two)."""
    return opponent_values(df, {c: f"{c}_adv" for c in features})


def build_feature_table(rows_with_ids: DataFrame, n: int = 3, blocked: bool = True) -> DataFrame:
    """The full feature table from distinct typed team rows that carry ``matchId``."""
    feats = season_features(rows_with_ids, feature_order(), n=n, blocked=blocked)
    return with_opponent_features(feats).select(*FEATURE_COLUMNS)


def as_written_feature_table(rows_with_ids: DataFrame, first_season: int = 2014, last_season: int = 2021) -> DataFrame:
    """The feature table as the legacy pandas implementation computed it.

    That implementation sorts by match day, accumulates post-match values
    (the row's own result included), then shifts them with a label-aligned
    assignment that does not move anything: a season's first row gets 0,
    rows 2 to k-2 keep their own post-match value and the last two rows get
    NULL.  Its opponent columns copy the row's own value, NULL when the row
    has no match id.  Only seasons ``first_season``..``last_season`` get
    features; running sums carry a missing input as NULL on that row.
    Stored copies are kept, as that implementation never removed them, and
    team names end at their first hyphen or dot.

    Post-match values are the month-blocked earlier-row sums plus the row's
    own value; k comes from a partially aggregated count per team season.
    """
    keys = ("match_date", "datetime", "h_a", "scored", "missed")
    order = _with_tiebreak([order_sql(c) for c in keys], set(keys))
    sums = list(dict.fromkeys([*TOTALS, *AVERAGES]))
    spec = RunningSpec(
        group=SEASON, order=order, sums=sums, lasts=list(FORM), n=2, block="_block", prefix="_aw_"
    )
    ran = running(rows_with_ids.withColumn("_block", month_block(F.col("datetime"))), spec)
    sizes = rows_with_ids.groupBy(*SEASON).agg(F.count(F.lit(1)).alias("_k"))
    df = ran.join(sizes, list(SEASON))
    pos = F.col("_aw_position")

    def cum(c):
        return F.when(F.col(c).isNotNull(), F.col(f"_aw_sum_{c}") + F.col(c))

    post = {}
    for c, name in TOTALS.items():
        post[name] = cum(c)
    for c, name in AVERAGES.items():
        post[name] = cum(c) / pos.cast("double")
    for c, name in FORM.items():
        post[name] = (F.col(f"_aw_last_{c}") + F.coalesce(F.col(c), F.lit(0))) / F.lit(3.0)
    df = df.withColumns(post)
    in_range = F.col("season").between(first_season, last_season)
    shifted = {}
    for name in FEATURES:
        kind = "bigint" if name in TOTALS.values() else "double"
        value = (
            F.when(pos == 1, F.lit(0))
            .when(pos >= F.col("_k") - 1, F.lit(None))
            .otherwise(F.col(name))
        )
        shifted[name] = F.when(in_range, value).cast(kind)
    df = df.withColumns(shifted)
    adv = {f"{c}_adv": F.when(F.col("matchId").isNotNull(), F.col(c)) for c in OPPONENT_FEATURES}
    adv["team"] = F.regexp_extract("team", "^[^-.]*", 0)
    return df.withColumns(adv).select(*FEATURE_COLUMNS)
