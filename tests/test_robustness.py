"""Odd input that must neither stop a job nor vanish from it."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from matchform.functions.columns import team_id_from_path
from matchform.operators.profile import histograms
from matchform.sources import pages as PG
from matchform.sources.csv_store import read_team_history_csv
from matchform.sources.loads import team_rows
from matchform.sources.tables import read_if_written


def page(variable, payload):
    # A made-up page that holds one script variable.
    return f"<script>var {variable} = JSON.parse('{payload}');</script>"


def test_very_long_payload_gives_its_row(spark):
    long = "x" * 25_000_000
    df = spark.range(1).select(F.concat(F.lit("var teamsData = JSON.parse('"), F.repeat(F.lit("x"), len(long)), F.lit("');")).alias("html"))
    assert df.select(F.length(PG.script_payload(F.col("html"), "teamsData"))).first()[0] == len(long)


def test_malformed_rosters_are_rejected(spark):
    good = json.dumps({"h": {"1": {"id": "1", "player": "made up"}}, "a": {}}).replace('"', r"\x22")
    texts = [good, "not json", good[:-9], "{\\x22h\\x22: 1", "{}"]
    rows = [(i, f"https://stats.example/match/{i}", page("rostersData", t)) for i, t in enumerate(texts)]
    found = PG.match_roster_rows(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id for r in found.rejects.collect()} == {1, 2, 3}
    assert [r.page_id for r in found.rows.collect()] == [0]


def test_ids_too_long_for_a_number(spark):
    long = "9" * 20
    df = spark.createDataFrame([(f"raw/L/{long}-T.csv", f"https://stats.example/match/{long}")], "path string, url string")
    assert tuple(df.select(team_id_from_path(df.path), PG.match_of_url(df.url)).first()) == (None, None)


def test_csv_numbers_and_headers(spark, tmp_path):
    names = "h_a,xG,xGA,npxG,npxGA,deep,deep_allowed,scored,missed,xpts,result,date,wins,draws,loses,pts,npxGD,ppda.att,ppda.def,ppda_allowed.att,ppda_allowed.def"
    line = "h,1,1,1,1,2,2,3.0,1,1,w,2020-01-01 12:00:00,1,0,0,3,0,1,1,1,1"
    folder = tmp_path / "raw" / "L"
    folder.mkdir(parents=True)
    (folder / "1-A.csv").write_text(f"{names}\n{line}\n")
    assert read_team_history_csv(spark, str(tmp_path / "raw")).first().scored == 3
    (folder / "2-B.csv").write_text(f"{names.replace('scored,missed', 'missed,scored')}\n{line}\n")
    rows = read_team_history_csv(spark, str(tmp_path / "raw")).selectExpr("substring_index(source_path, '/', -1)", "scored", "missed").collect()
    assert sorted(map(tuple, rows)) == [("1-A.csv", 3, 1), ("2-B.csv", 1, 3)]


def test_histogram_of_a_column_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    counts = {(r.column, r.bin): r["count"] for r in histograms(df, ["x", "y"], bins=2).collect()}
    assert counts == {("x", 1): 1, ("x", 2): 1, ("y", 1): 0, ("y", 2): 0}


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    with pytest.raises(AnalysisException):
        read_if_written(spark, str(tmp_path / "broken"))
