"""Keep a roster table current from a stream of fetched pages.

The table holds one row for every version of a match's roster that came in, with
all its players, or none where the page shows an empty roster.  The newest version
of a match (latest ``fetched_at``, then largest ``page_id``) is its roster.  Batches
only ever add rows, and a row that comes twice changes nothing, so late pages, any
order of arrival and replays after a restart all lead to the same rosters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.plans.ingest import ROSTER_COLUMNS
from matchform.schemas import CRAWL_PAGES, ROSTERS
from matchform.session import new_work_dir
from matchform.sources import pages as PG
from matchform.sources.tables import read_if_written


def roster_versions(pages: DataFrame) -> DataFrame:
    """One row per match page with rosters: the version it stands for, its players, date and score.

    ``players`` is NULL where the payload is no JSON.
    """
    html = F.col("html")
    found = PG.match_rosters(
        PG.ok_pages(pages, "match"),
        fetched_at=F.col("fetched_at"),
        matchId=PG.match_of_url(F.col("url")),
        date=PG.date_shown(html),
        _score=PG.score_shown(html),
    )
    goals = {"homeScore": PG.goals_shown(F.col("_score"), 1), "awayScore": PG.goals_shown(F.col("_score"), 2)}
    return found.withColumns(goals).drop("_score")


def add_versions(spark: SparkSession, batch: DataFrame, table: str, quarantine: str) -> None:
    """Append the roster versions of one batch of pages; pages that don't parse go to ``quarantine``."""
    versions = roster_versions(batch).persist()
    try:
        rejects = versions.where("players is null").select("page_id", "url", F.lit("malformed rostersData").alias("reason"))
        rejects.write.mode("append").parquet(quarantine)
        versions.where("players is not null").drop("url").write.mode("append").parquet(table)
    finally:
        versions.unpersist()


def run_roster_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every page file available under ``source`` and stop (restartable)."""
    reader = spark.readStream.schema(CRAWL_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        add_versions(spark, batch, table, table + "-quarantine")

    stream = reader.parquet(source).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def read_rosters(spark: SparkSession, table: str) -> DataFrame:
    """The current rosters; no rows where no page with rosters has come in yet."""
    versions = read_if_written(spark, table)
    if versions is None:
        return spark.createDataFrame([], ROSTERS).select(*ROSTER_COLUMNS)
    shown = F.max_by(F.struct("players", "date", "homeScore", "awayScore"), F.struct("fetched_at", "page_id"))
    newest = versions.groupBy("matchId").agg(shown.alias("shown"))
    each = newest.select("matchId", F.explode("shown.players").alias("p"), "shown.date", "shown.homeScore", "shown.awayScore")
    return each.select("p.*", "date", "homeScore", "awayScore", "matchId").select(*ROSTER_COLUMNS)


def roster_stream_ingest(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Roster table kept current by streaming the fetched pages stored under ``root``."""
    table = table or new_work_dir(spark, "rosters-stream")
    checkpoint = checkpoint or table + "-checkpoint"
    # A glob that names exactly the stored page file; a stream source must be a pattern or folder.
    run_roster_stream(spark, f"{root.rstrip('/')}/crawl_pages.parque[t]", table, checkpoint)
    return read_rosters(spark, table)
