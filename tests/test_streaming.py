"""The streaming roster table does not depend on arrival order or replays."""

import datetime

import pandas as pd

from matchform.schemas import CRAWL_PAGES
from matchform.session import new_work_dir
from matchform.streaming import rosters as RS


def test_stream_order_and_replay(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    pages = pd.read_parquet(f"{root}/crawl_pages.parquet")
    ordered = new_work_dir(spark, "stream-ordered")
    RS.roster_stream_ingest(spark, root, table=ordered)
    want = RS.read_rosters(spark, ordered).toPandas().sort_values("id").reset_index(drop=True)
    assert want.id.is_unique
    # Feed the same pages newest first, in small files, one file per batch.
    src = tmp_path / "pages"
    src.mkdir()
    shuffled = pages.sort_values("fetched_at", ascending=False).reset_index(drop=True)
    for i in range(0, len(shuffled), 4):
        shuffled.iloc[i : i + 4].to_parquet(src / f"part-{i:04d}.parquet", index=False)
    table = new_work_dir(spark, "stream-shuffled")
    checkpoint = table + "-checkpoint"
    RS.run_roster_stream(spark, str(src), table, checkpoint, max_files_per_trigger=1)
    # A restart with the same checkpoint finds nothing new and changes nothing.
    RS.run_roster_stream(spark, str(src), table, checkpoint, max_files_per_trigger=1)
    got = RS.read_rosters(spark, table).toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def roster_page(page_id, match, day, payload):
    """A made-up match page with this text as its rosters."""
    html = (
        '<ul class="breadcrumb"><li>Home</li><li>Aug 9 2021</li></ul><div class="header-wrapper"><a>A</a><span>2 - 1</span><a>B</a></div>'
        f"<script>var rostersData = JSON.parse('{payload}');</script>"
    )
    return (page_id, f"https://stats.example/match/{match}", 200, datetime.datetime(2021, 9, day), html)


def test_versions_come_from_one_pass_over_the_pages(spark, data_dir, capsys):
    RS.roster_versions(spark.read.schema(CRAWL_PAGES).parquet(f"{data_dir}/odd/crawl_pages.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_newest_page_decides_and_one_empty_side_is_no_fault(spark):
    def players(*ids):
        return "{" + ", ".join(f'"{i}": {{"id": "{i}", "team_id": "3"}}' for i in ids) + "}"

    pages = [
        roster_page(1, 10, 1, f'{{"h": {players(1, 2)}, "a": []}}'),
        roster_page(2, 11, 1, f'{{"h": {players(3)}, "a": {players(4)}}}'),
        roster_page(3, 11, 2, '{"h": [], "a": []}'),  # refetched, and nobody plays any more
        roster_page(4, 12, 2, '{"h": {"5": {"id"'),  # cut off
        roster_page(5, 10, 1, f'{{"h": {players(1, 6)}, "a": {{}}}}'),
    ]
    for order in (pages, pages[::-1]):
        table = new_work_dir(spark, "stream-made-up")
        for page in [*order, order[0]]:  # one page comes twice
            RS.add_versions(spark, spark.createDataFrame([page], CRAWL_PAGES), table, table + "-quarantine")
        got = {(r.id, r.matchId, r.homeScore, r.date) for r in RS.read_rosters(spark, table).collect()}
        assert got == {(1, 10, 2, "Aug 9 2021"), (6, 10, 2, "Aug 9 2021")}
        assert {r.page_id for r in spark.read.parquet(table + "-quarantine").collect()} == {4}
