"""CSV stores read back to the same rows as the tables they were written from."""

import os

import numpy as np
import pandas as pd
from helpers import assert_same_rows

from matchform.sources.csv_store import read_rosters_csv, read_team_history_csv


def test_team_history_round_trip(spark, data_dir, tmp_path):
    tm = pd.read_parquet(f"{data_dir}/sf0.001/team_matches.parquet")
    flat = tm.copy()
    for part in ("ppda", "ppda_allowed"):
        for f in ("att", "def"):
            flat[f"{part}.{f}"] = tm[part].map(lambda d, f=f: None if d is None else d[f])
    flat = flat.drop(columns=["ppda", "ppda_allowed"])
    for path, rows in flat.groupby("source_path"):
        target = tmp_path / path
        os.makedirs(target.parent, exist_ok=True)
        rows.drop(columns=["source_path"]).reset_index(drop=True).to_csv(target)
    got = read_team_history_csv(spark, str(tmp_path / "raw"))
    got = got.selectExpr("element_at(split(source_path, '/'), -2) AS league", "element_at(split(source_path, '/'), -1) AS file",
                         "h_a", "scored", "missed", "date", "pts", "xG", "ppda.att AS att", "ppda_allowed.def AS adef")
    want = pd.DataFrame({
        "league": tm.source_path.str.split("/").str[-2], "file": tm.source_path.str.split("/").str[-1],
        "h_a": tm.h_a, "scored": tm.scored, "missed": tm.missed, "date": tm.date, "pts": tm.pts, "xG": tm.xG,
        "att": tm.ppda.map(lambda d: None if d is None else d["att"]),
        "adef": tm.ppda_allowed.map(lambda d: None if d is None else d["def"]),
    })
    assert_same_rows(got, want)


def test_rosters_by_header_name(spark, data_dir, tmp_path):
    r = pd.read_parquet(f"{data_dir}/sf0.001/rosters.parquet")
    cols = list(r.columns)
    shuffled = r[list(np.random.default_rng(1).permutation(cols))]
    shuffled.to_csv(tmp_path / "rosters.csv")
    got = read_rosters_csv(spark, str(tmp_path / "rosters.csv"))
    assert got.columns == cols
    assert_same_rows(got, r)


def test_rows_are_not_sent_to_every_task(spark, tmp_path):
    for team in (1, 2):
        os.makedirs(tmp_path / "L", exist_ok=True)
        (tmp_path / "L" / f"{team}-T.csv").write_text(",h_a,xG,xGA,date\n0,h,1,2,2020-01-01 12:00:00\n")
    rows = read_team_history_csv(spark, str(tmp_path))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan and "csv-headers" in "".join(rows.inputFiles()) and rows.count() == 2
    built = rows._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in built and "BuildLeft" not in built
