"""Team ratings from goal margins: ridge regression on a table of matches.

A season's ratings r and home advantage H minimise the squared errors of
``margin = H + r_home - r_away`` plus the squares of all ratings.  The normal
equations have one row per team and one entry per pair of teams that met, so they
stay a table.  Conjugate gradients solve all seasons side by side; a step is one
join of the pairs with the current direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import new_work_dir

MOST_STEPS = 200


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "ratings")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _over(expression: str) -> str:
    """A season's sum over its teams."""
    return f"sum({expression}) over (partition by season)"


def rate_teams(matches: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``matches`` (number), ``rating`` and ``home_advantage`` per season and team.

    ``matches`` has ``season``, ``home``, ``away`` (different teams) and ``margin``,
    all known.  Stops when every season's residual is below ``tolerance`` times what
    it was at first.
    """
    home = F.struct(F.col("home").alias("team_id"), F.col("away").alias("other"), F.lit(1).alias("side"))
    away = F.struct(F.col("away").alias("team_id"), F.col("home").alias("other"), F.lit(-1).alias("side"))
    sides = matches.select("season", "margin", F.explode(F.array(home, away)).alias("s")).select("season", "margin", "s.*")
    pairs = _stored(sides.groupBy("season", "team_id", "other").agg(F.count("*").alias("met"), F.sum("side").alias("at_home"), F.sum(F.col("side") * F.col("margin")).alias("goals")))

    # Without H: (L + 1) r - b (b . r) / m = g - b M / m, where b counts home less away matches, and m all matches.
    teams = pairs.groupBy("season", "team_id").agg(F.sum("met").alias("matches"), F.sum("at_home").alias("b"), F.sum("goals").cast("double").alias("g"))
    totals = matches.groupBy("season").agg(F.count("*").alias("m"), F.sum("margin").cast("double").alias("all_margins"))
    start = teams.join(totals, "season").selectExpr("*", "0D as x", "g - b * all_margins / m as r", "g - b * all_margins / m as p")
    state = _stored(start.selectExpr("*", f"{_over('r * r')} as rr", f"{_over('r * r')} as first"))

    for _ in range(MOST_STEPS):
        if state.where(f"rr > first * {tolerance**2!r}").isEmpty():
            break
        direction = state.select("season", F.col("team_id").alias("other"), "p")
        met = pairs.join(direction, ["season", "other"]).groupBy("season", "team_id").agg(F.sum(F.col("met") * F.col("p")).alias("near"))
        step = state.join(met, ["season", "team_id"]).selectExpr("*", f"(matches + 1) * p - near - b * {_over('b * p')} / m as q")
        step = step.selectExpr("*", f"coalesce(try_divide(rr, {_over('p * q')}), 0) as alpha")
        step = step.selectExpr("*", "x + alpha * p as x1", "r - alpha * q as r1").selectExpr("*", f"{_over('r1 * r1')} as rr1")
        kept = ["season", "team_id", "matches", "b", "g", "m", "all_margins"]
        state = _stored(step.selectExpr(*kept, "x1 as x", "r1 as r", "r1 + coalesce(try_divide(rr1, rr), 0) * p as p", "rr1 as rr", "first"))
    return state.selectExpr("season", "team_id", "matches", "x as rating", f"(all_margins - {_over('b * x')}) / m as home_advantage")
