"""Model rows: selection, labels, seeded exact splits and fitted preprocessing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import outcome_label

FORM_FEATURES = [
    "avgn_points",
    "avgn_scored_goals",
    "avgn_missed_goals",
    "avgn_points_adv",
    "avgn_scored_goals_adv",
    "avgn_missed_goals_adv",
]
TOTAL_FEATURES = [
    "season_points",
    "scored_goals_season",
    "missed_goals_season",
    "season_points_adv",
    "scored_goals_season_adv",
    "missed_goals_season_adv",
]
SIDE_SLOTS = ["h_a_a", "h_a_h"]
GOAL_FEATURES = ["deep", "ppda_att", "ppda_def", "npxG", "h_a_a", "h_a_h"]


def filter_scope(df: DataFrame, leagues: Sequence[str] | None = None, seasons: Sequence[int] | None = None) -> DataFrame:
    """Optional league and season membership filters; None keeps everything."""
    if leagues is not None:
        df = df.filter(F.col("league").isin(list(leagues)))
    if seasons is not None:
        df = df.filter(F.col("season").isin(list(seasons)))
    return df


def side_slots(h_a: Column) -> dict:
    """One 0/1 column per side; both 0 when the side is missing."""
    return {
        "h_a_a": F.when(h_a == "a", 1).otherwise(0).cast("int"),
        "h_a_h": F.when(h_a == "h", 1).otherwise(0).cast("int"),
    }


def model_rows(features_table: DataFrame, numeric: Sequence[str], leagues=None, seasons=None) -> DataFrame:
    """Rows with every numeric feature present, side slots and the outcome label.

    Rows missing only the side or the label stay; the label of 0/1/3 points
    is 0/1/2.
    """
    df = filter_scope(features_table, leagues, seasons)
    df = df.withColumns(side_slots(F.col("h_a"))).withColumn("label", outcome_label(F.col("pts")))
    return df.na.drop(subset=list(numeric))


def unit_key() -> Column:
    """A match, or the team row itself when the match is unknown."""
    return F.when(F.col("matchId").isNotNull(), F.concat(F.lit("m:"), F.col("matchId").cast("string"))).otherwise(
        F.concat(F.lit("t:"), F.col("team_id").cast("string"), F.lit("@"), F.col("datetime").cast("string"))
    )


def exact_split(
    rows: DataFrame,
    unit: Column,
    seed: int,
    counts,
    names: Sequence[str],
    buckets: int = 1024,
) -> DataFrame:
    """Assign each unit to a named part with exact part sizes, reproducibly.

    Units are ordered by a seeded hash; ``counts(total)`` gives the size of
    every part but the last, taken in that order.  The ordering never sorts
    all units in one task: units fall into ``buckets`` hash buckets, bucket
    sizes give each bucket's offset (a table of ``buckets`` rows), and units
    are ranked only inside their bucket.  The result depends on the seed and
    the units, not on partitioning or row order.
    """
    units = rows.select(unit.alias("_unit")).distinct()
    hashed = units.withColumn("_h", F.xxhash64(F.lit(seed), F.col("_unit"))).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets))
    )
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: an ordered window over at most ``buckets`` rows.
    order = Window.orderBy("_b")
    offsets = sizes.select(
        "_b",
        F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    inner = Window.partitionBy("_b").orderBy("_h", "_unit")
    ranked = hashed.join(F.broadcast(offsets), "_b").withColumn("_rank", F.col("_off") + F.row_number().over(inner))
    bounds = counts(F.col("_total"))
    label = F.lit(names[-1])
    edge = F.lit(0)
    conds = []
    for name, size in zip(names[:-1], bounds):
        edge = edge + size
        conds.append((F.col("_rank") <= edge, name))
    expr = None
    for cond, name in conds:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = label if expr is None else expr.otherwise(label)
    assigned = ranked.select("_unit", expr.alias("split"))
    return rows.withColumn("_unit", unit).join(assigned, "_unit").drop("_unit")


def train_test_counts(train: float = 0.8):
    def counts(total):
        return [F.floor(total * F.lit(train) + F.lit(1e-9))]

    return counts


def train_val_test_counts(held_share: float = 0.2):
    def counts(total):
        held = F.ceil(total * F.lit(held_share) - F.lit(1e-9))
        test = F.ceil(held * F.lit(0.5) - F.lit(1e-9))
        return [total - held, held - test]

    return counts


@dataclass
class Preprocessing:
    """Fitted imputation, min-max scaling and one-hot side encoding."""

    numeric: list
    means: list
    mins: list
    maxs: list
    categories: list
    fill: str = "missing"

    def features(self, side: Column) -> Column:
        parts = []
        for c, mean, lo, hi in zip(self.numeric, self.means, self.mins, self.maxs):
            x = F.coalesce(F.col(c).cast("double"), F.lit(mean).cast("double"))
            if lo is None or hi is None or hi == lo:
                parts.append(F.lit(0.0))
            else:
                parts.append((x - F.lit(lo)) / F.lit(hi - lo))
        filled = F.coalesce(side, F.lit(self.fill))
        parts += [F.when(filled == cat, 1.0).otherwise(0.0) for cat in self.categories]
        return F.array(*parts)


def fit_preprocessing(fit_rows: DataFrame, numeric: Sequence[str], categorical: str = "h_a", fill: str = "missing") -> Preprocessing:
    """Fit on ``fit_rows``: means and ranges of the numeric columns, sorted categories.

    One aggregation pass; only the fitted numbers (and the distinct
    categories of one column) reach the driver.
    """
    aggs = []
    for c in numeric:
        aggs += [F.avg(c), F.min(c), F.max(c)]
    aggs.append(F.array_sort(F.collect_set(F.coalesce(F.col(categorical), F.lit(fill)))))
    row = fit_rows.agg(*aggs).first()
    k = len(numeric)
    means = [row[3 * i] for i in range(k)]
    mins = [row[3 * i + 1] for i in range(k)]
    maxs = [row[3 * i + 2] for i in range(k)]
    return Preprocessing(list(numeric), means, mins, maxs, list(row[3 * k] or []), fill)


def category_slots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column``, ``value`` (as text) and ``slot`` (from 0) of every distinct value; a column's own order decides."""
    found = None
    for name in columns:
        values = df.select(F.col(name).alias("v")).where(F.col("v").isNotNull()).distinct()
        ranked = values.select(F.lit(name).alias("column"), F.col("v").cast("string").alias("value"), F.row_number().over(Window.orderBy("v")).alias("place"))
        found = ranked if found is None else found.unionAll(ranked)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return found.select("column", "value", (F.row_number().over(Window.orderBy(order, "place")) - 1).cast("int").alias("slot"))


def encode_rows(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str) -> DataFrame:
    """Add ``features`` (numeric values, then one 0/1 slot per category) and ``target``.

    Slots are those of all rows of ``df``; after that, rows without one of the
    numeric values are dropped.  A missing category has zeros in all of its
    slots.  Points as a target become classes: above 2 counts as 2.
    """
    values = F.array(*[F.col(c).cast("double") for c in numeric])
    goal = F.col(target).cast("double")
    rows = df.na.drop(subset=list(numeric)).withColumn("target", F.least(goal, F.lit(2.0)) if target == "pts" else goal)
    if not categorical:
        return rows.withColumn("features", values)
    slots = category_slots(df, categorical)
    for i, name in enumerate(categorical):
        own = slots.where(F.col("column") == name).select(F.col("value").alias(f"_value{i}"), F.col("slot").alias(f"_slot{i}"))
        rows = rows.join(own, F.col(name).cast("string") == F.col(f"_value{i}"), "left").drop(f"_value{i}")
    taken = F.array(*[F.col(f"_slot{i}") for i in range(len(categorical))])
    size = slots.agg(F.count("*").cast("int").alias("_slots"))
    flags = F.when(F.col("_slots") > 0, F.transform(F.sequence(F.lit(0), F.col("_slots") - 1), lambda s: F.coalesce(F.array_contains(F.array_compact(taken), s), F.lit(False)).cast("double")))
    encoded = rows.join(size, F.lit(True)).withColumn("features", F.concat(values, F.coalesce(flags, F.array().cast("array<double>"))))
    return encoded.drop("_slots", *[f"_slot{i}" for i in range(len(categorical))])
