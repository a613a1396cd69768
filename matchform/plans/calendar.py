"""One calendar of played and upcoming matches per team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators.tables import union_tables
from matchform.operators.windows import RunningSpec, order_sql, running
from matchform.session import new_work_dir
from matchform.sources import loads, sinks
from matchform.sources.tables import read_table

CALENDAR_COLUMNS = ["team_id", "team", "league", "season", "kickoff", "h_a", "fixture_id", "scored", "missed", "pts", "rest_days"]


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Two rows per fixture, one for each team."""
    sides = [F.struct(F.lit(h_a).alias("h_a"), F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_team").alias("team")) for h_a, side in (("h", "home"), ("a", "away"))]
    each = fixtures.withColumn("side", F.explode(F.array(*sides)))
    return each.select("side.*", "league", "season", C.kickoff(F.col("kickoff")).alias("kickoff"), "fixture_id")


def with_rest_days(calendar: DataFrame) -> DataFrame:
    """Add the days since the day of the team's latest strictly earlier kick-off; NULL where there is none.

    Matches with the same kick-off share a value.  Every team's kick-offs are put
    in order once, in ranges of bounded size.
    """
    moments = calendar.select("team_id", "kickoff").distinct()
    spec = RunningSpec(group=("team_id",), order=[order_sql("kickoff")], maxes=["kickoff"], ranges="kickoff")
    last = running(moments, spec).select("team_id", "kickoff", F.col("_run_max_kickoff").alias("_last"))
    rest = F.date_diff(F.to_date("kickoff"), F.to_date("_last"))
    return calendar.join(last, ["team_id", "kickoff"], "left").withColumn("rest_days", rest).drop("_last")


def team_calendar(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every played and upcoming match of every team with the days of rest before it.

    The calendar is stored at ``out`` in order of kick-off, file after file.
    """
    played = loads.team_rows(read_table(spark, root, "team_matches")).withColumnRenamed("datetime", "kickoff")
    played = played.select("team_id", "team", "league", "season", "kickoff", "h_a", "scored", "missed", "pts")
    both = union_tables(played, fixture_sides(read_table(spark, root, "fixtures")))
    calendar = with_rest_days(both).select(*CALENDAR_COLUMNS).orderBy("kickoff", "team_id", "h_a")
    path = out or new_work_dir(spark, "team-calendar")
    sinks.write_table(calendar, path)
    return sinks.read_back(spark, calendar, path)
