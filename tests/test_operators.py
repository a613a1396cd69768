"""Operators on small rows built here, against hand-worked values or brute force.

All teams, matches and figures in this file are made up for the tests.
"""

import datetime as dt
import random
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.ml import network as NN
from matchform.operators import features as FT
from matchform.operators import joins as J
from matchform.operators import prep as PR
from matchform.operators import profile as PF
from matchform.operators.windows import RunningSpec, in_ranges, month_block, order_sql, running

BASE = dt.datetime(2020, 8, 20, 15, 0)


def season_rows(spark, pts, team=1, season=2020, match_ids=None):
    rows = []
    for i, p in enumerate(pts):
        when = BASE + dt.timedelta(days=9 * i)
        mid = None if match_ids is None else match_ids[i]
        rows.append((team, season, when, mid, "h", p, p // 3, 0, float(p)))
    return spark.createDataFrame(rows, "team_id long, season int, datetime timestamp_ntz, matchId long, h_a string, pts int, scored int, missed int, xG double")


def test_blocked_equals_single_window(spark):
    rng = random.Random(5)
    rows = []
    for team in range(4):
        start = BASE + dt.timedelta(days=rng.randint(0, 5))
        for i in range(rng.randint(1, 40)):
            when = start + dt.timedelta(days=rng.choice([0, 1, 3, 7, 30]) * (i > 0) + 2 * i)
            rows.append((team, 2020, when, rng.choice([0, 1, 3]), rng.randint(0, 4), None if rng.random() < 0.2 else rng.random()))
    df = spark.createDataFrame(rows, "team_id long, season int, datetime timestamp_ntz, pts int, scored int, xG double")
    df = df.withColumn("_block", month_block(F.col("datetime")))
    order = [order_sql("datetime"), order_sql("pts"), order_sql("scored"), order_sql("xG")]
    spec = dict(group=("team_id", "season"), order=order, sums=["pts", "xG"], lasts=["pts", "scored"], maxes=["scored", "xG"], n=3)
    a = running(df, RunningSpec(**spec, block="_block")).toPandas()
    b = running(df, RunningSpec(**spec)).toPandas()
    key = ["team_id", "_run_position"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    for c in ["_run_before", "_run_sum_pts", "_run_last_pts", "_run_last_scored", "_run_max_scored"]:
        assert np.array_equal(a[c].astype(float), b[c].astype(float), equal_nan=True), c
    assert np.allclose(a["_run_sum_xG"].astype(float), b["_run_sum_xG"].astype(float))
    assert np.allclose(a["_run_max_xG"].astype(float), b["_run_max_xG"].astype(float), equal_nan=True)


def test_one_busy_team_is_dealt_into_even_ranges(spark):
    rng = random.Random(6)
    days = sorted(rng.sample(range(100_000), 3000))
    rows = [(1, 2020, BASE + dt.timedelta(minutes=d), rng.randint(0, 3), rng.randint(0, 4)) for d in days]
    rows += [(team, 2020, BASE + dt.timedelta(days=i), 1, 1) for team in range(2, 6) for i in range(20)]
    df = spark.createDataFrame(rows, "team_id long, season int, datetime timestamp_ntz, pts int, scored int")
    spec = RunningSpec(group=("team_id", "season"), order=[order_sql("datetime")], sums=["pts"], lasts=["pts"], maxes=["scored"], ranges="datetime")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(df, spec).groupBy("_run_range").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 2 * len(rows) / len(sizes)
    key = ["team_id", "_run_position"]
    a, b = (running(df, s).toPandas().sort_values(key).reset_index(drop=True) for s in (spec, replace(spec, ranges=None)))
    assert a.equals(b[a.columns].astype(a.dtypes))


def test_six_match_season(spark):
    df = season_rows(spark, [3, 1, 0, 3, 3, 1])
    out = FT.season_features(df, [order_sql("datetime")], totals={"pts": "season_points"}, averages={"pts": "avg"}, form={"pts": "form"})
    got = out.orderBy("datetime").toPandas()
    assert list(got.season_points) == [0, 3, 4, 4, 7, 10]
    assert np.allclose(got.avg, [0, 3, 2, 4 / 3, 7 / 4, 2])
    assert np.allclose(got.form, [0, 1, 4 / 3, 4 / 3, 4 / 3, 2])


def test_legacy_shift_and_copy(spark):
    df = season_rows(spark, [3, 1, 0, 3, 3, 1], match_ids=[1, 2, 3, 4, 5, None])
    df = df.withColumns({
        "team": F.lit("T"), "league": F.lit("L"), "match_date": F.to_date("datetime"), "h_a_boolean": F.lit(1),
        **{c: F.lit(None).cast("double") for c in ["xGA", "npxG", "npxGA", "deep", "deep_allowed", "xpts", "npxGD",
           "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def"]},
        "result": F.lit("w"), "wins": F.lit(1), "draws": F.lit(0), "loses": F.lit(0),
    })
    got = FT.as_written_feature_table(df).orderBy("datetime").toPandas()
    assert got.season_points.tolist()[:4] == [0, 4, 4, 7] and got.season_points[4:].isna().all()
    assert np.allclose(got.avgn_points[:4], [0, 4 / 3, 4 / 3, 4 / 3])
    assert got.season_points_adv[:4].tolist() == got.season_points[:4].tolist()
    assert pd.isna(got.season_points_adv.iloc[5])
    for k, want in [(1, [0]), (2, [0, None]), (3, [0, None, None])]:
        short = FT.as_written_feature_table(df.orderBy("datetime").limit(k)).orderBy("datetime").toPandas()
        assert [None if pd.isna(v) else v for v in short.season_points] == want


def test_opponent_copies_only_pairs(spark):
    rows = [(1, 10, 7), (1, 20, 2), (2, 30, 5), (None, 40, 1), (None, 50, 9), (3, 60, 4), (3, 61, 4), (3, 62, 4)]
    df = spark.createDataFrame(rows, "matchId long, team_id long, pts int").withColumn("h_a", F.lit("h"))
    got = {r.team_id: r.opp for r in J.opponent_values(df, {"pts": "opp"}).collect()}
    assert got == {10: 2, 20: 7, 30: None, 40: None, 50: None, 60: None, 61: None, 62: None}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)] + [(None,)], "v double")
    got = PF.histograms(df, ["v"]).orderBy("bin").toPandas()
    assert got["count"].tolist() == [2] + [1] * 9
    const = PF.histograms(spark.createDataFrame([(4.0,), (4.0,)], "v double"), ["v"]).orderBy("bin").toPandas()
    assert const["count"].tolist() == [2] + [0] * 9


def test_preprocessing_constant_and_unseen(spark):
    fit = spark.createDataFrame([(2.0, 1.0, "a"), (4.0, 1.0, "h")], "x double, k double, h_a string")
    prep = PR.fit_preprocessing(fit, ["x", "k"])
    rows = spark.createDataFrame([(5.0, 1.0, "z"), (None, 3.0, None)], "x double, k double, h_a string")
    got = [r.f for r in rows.select(prep.features(F.col("h_a")).alias("f")).collect()]
    assert got[0] == [1.5, 0.0, 0.0, 0.0]
    assert got[1] == [0.5, 0.0, 0.0, 0.0]


def test_labels_and_margins(spark):
    df = spark.createDataFrame([(0, 0.5), (1, 0.75), (3, -0.5), (None, -0.75)], "pts int, m double")
    got = df.select(C.outcome_label(F.col("pts")).alias("l"), C.result_from_margin(F.col("m"), F.lit(0.0)).alias("r")).collect()
    assert [r.l for r in got] == [0, 1, 2, None]
    assert [r.r for r in got] == ["d", "w", "d", "l"]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(20, 4)), rng.integers(0, 3, size=20).astype(float)
    for output, target in (("softmax", y), ("sigmoid", (y > 0).astype(float)), ("linear", y)):
        net = NN.Network.init([4, 5, 3 if output == "softmax" else 1], output, std=0.5, seed=1)
        _, grads = net.loss_and_grad(X, target)
        g = np.concatenate([x.ravel() for x in grads])
        vec = net.flat()
        for i in range(0, len(vec), 7):
            e = np.zeros_like(vec)
            e[i] = 1e-6
            hi, _ = net.with_flat(vec + e).loss_and_grad(X, target, with_grad=False)
            lo, _ = net.with_flat(vec - e).loss_and_grad(X, target, with_grad=False)
            assert abs((hi - lo) / 2e-6 - g[i]) < 1e-4 * max(1.0, abs(g[i]))

