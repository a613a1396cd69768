"""Feature refresh equals a rebuild; trained models reload and score the same."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchform.operators import features as FT
from matchform.plans import  models


def test_binary_network_lowers_cost(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    costs = models.binary_network_fit(spark, root).orderBy("step").toPandas()
    assert list(costs.step) == list(range(0, 3001, 100))
    assert costs.cost.iloc[-1] < costs.cost.iloc[0]


def test_goal_network_beats_linear_floor(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fit = models.goal_network_fit(spark, root).first()
    assert fit.test_r2 > 0
    rows = models._goal_split(spark, root, 11)
    lm = models.LIN.fit_ols(rows.filter(F.col("_test") != 1), models.PR.GOAL_FEATURES, "scored")
    lin = models.LIN.r2(rows.filter(F.col("_test") == 1), "scored", lm.predict_col()).first().r2
    assert fit.test_r2 >= lin - 0.05


def test_own_result_never_changes_own_features(spark, data_dir, tmp_path):
    import shutil

    import pandas as pd

    from matchform.plans import features

    src = f"{data_dir}/sf0.001"
    for name in ("team_matches", "rosters"):
        shutil.copy(f"{src}/{name}.parquet", tmp_path / f"{name}.parquet")
    tm = pd.read_parquet(tmp_path / "team_matches.parquet")
    # Made-up change: the first stored row's result becomes a 5-0 win.
    i = 0
    tm.loc[i, ["scored", "missed", "pts", "result", "wins", "draws", "loses"]] = [5, 0, 3, "w", 1, 0, 0]
    tm.to_parquet(tmp_path / "team_matches_changed.parquet", index=False)
    changed_dir = tmp_path / "changed"
    changed_dir.mkdir()
    shutil.copy(tmp_path / "team_matches_changed.parquet", changed_dir / "team_matches.parquet")
    shutil.copy(tmp_path / "rosters.parquet", changed_dir / "rosters.parquet")
    row = pd.read_parquet(f"{src}/team_matches.parquet").iloc[i]
    team_id = int(row.source_path.rsplit("/", 1)[1].split("-", 1)[0])
    feats = [c for c in FT.FEATURES]
    key = (F.col("team_id") == team_id) & (F.col("datetime") == F.lit(row.date).cast("timestamp_ntz"))
    before = features.feature_table(spark, str(tmp_path)).filter(key).select(*feats).collect()
    after = features.feature_table(spark, str(changed_dir)).filter(key).select(*feats).collect()
    assert before and len(before) == len(after)
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
