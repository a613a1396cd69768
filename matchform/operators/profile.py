"""Column profiles: missing values, equal-width histograms and approximate quantiles.

All profiles aggregate in one pass per table with partial aggregation; the
per-column statistics (a handful of rows) are the only thing joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _is_missing(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing (NULL or NaN) count and percentage per column, ranked by most missing.

    The percentage is rounded to two places with halves to even.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(columns)])
    long = counts.select("_rows", F.inline(pairs))
    out = long.withColumn(
        "missing_pct",
        F.when(F.col("_rows") > 0, F.bround(100.0 * F.col("missing") / F.col("_rows"), 2)).otherwise(F.lit(0.0)),
    )
    w = Window.orderBy(F.col("missing").desc(), F.col("column").asc())
    # One row per profiled column: a global window over a few rows.
    return out.select("column", "missing", "missing_pct", F.row_number().over(w).cast("int").alias("rank"))


def to_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) pairs with every value cast to double, NULLs kept."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width, right-closed bins per column over its non-NULL values.

    Bin 1 is [lo, lo + w], bin i > 1 is (lo + (i-1)w, lo + iw], the maximum
    falls in the last bin, and a constant column puts everything in bin 1.
    Every bin is listed, empty ones with count 0; a column without values has
    bins without boundaries.  A value's bin is found by
    division and then checked against the same boundary expressions that are
    reported, so rounding never moves a value across a boundary.
    """
    long = to_long(df, columns).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per profiled column, so the statistics are broadcast.
    joined = long.join(F.broadcast(stats), "column")

    def bound(b):
        return F.col("lo") + b * F.col("w")

    guess = F.least(F.greatest(F.ceil((F.col("value") - F.col("lo")) / F.col("w")), F.lit(1)), F.lit(bins)).cast("int")
    fixed = (
        F.when(F.col("w") == 0, F.lit(1))
        .when((guess > 1) & (F.col("value") <= bound(guess - 1)), guess - 1)
        .when((guess < bins) & (F.col("value") > bound(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = joined.select("column", fixed.alias("bin")).groupBy("column", "bin").count()
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    grid = names.join(F.broadcast(stats), "column", "left").select("column", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        bound(F.col("bin") - 1).alias("lower"),
        bound(F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float] = QUANTILE_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per column; the rank error is at most n / ``accuracy``.

    Uses Spark's mergeable quantile summaries, so each task summarises its
    rows and only the summaries are combined.  A column without values gives
    NULL at every level.
    """
    long = to_long(df, columns).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    levels = [float(q) for q in levels]
    per_col = long.groupBy("column").agg(
        F.percentile_approx("value", F.array(*[F.lit(q) for q in levels]), accuracy).alias("_v")
    )
    pairs = F.transform(
        F.array(*[F.lit(q) for q in levels]),
        lambda q, i: F.struct(q.alias("q"), F.element_at(F.col("_v"), i + 1).alias("value")),
    )
    return per_col.select("column", F.inline(pairs))
