"""Profiles whose result is not one exact table: quantiles, name conflicts."""

import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from matchform.operators.players import normalize_name
from matchform.operators.quality import roster_checks
from matchform.plans import players, quality
from matchform.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    tm = pd.read_parquet(f"{root}/team_matches.parquet")
    for part in ("ppda", "ppda_allowed"):
        for f in ("att", "def"):
            tm[f"{part}_{f}"] = tm[part].map(lambda d, f=f: None if d is None else d[f])
    got = quality.feature_quantile_profile(spark, root).toPandas()
    assert len(got) == len(quality.NUMERIC) * 7
    for row in got.itertuples():
        values = np.sort(pd.to_numeric(tm[row.column], errors="coerce").dropna().to_numpy())
        n = len(values)
        if n == 0:
            assert pd.isna(row.value)
            continue
        ranks = np.nonzero(values == row.value)[0] + 1
        assert len(ranks) > 0
        assert np.any(np.abs(ranks - row.q * n) <= 0.01 * n + 1)


def test_name_normalisation():
    # Made-up names with a decomposed accent and irregular spaces.
    decomposed = "José  María "
    assert normalize_name(decomposed) == unicodedata.normalize("NFC", "José María")
    assert normalize_name(None) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_conflicts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    r = pd.read_parquet(f"{root}/rosters.parquet")
    want = {}
    for pid, names in r.groupby("player_id")["player"]:
        distinct = sorted(set(names))
        if len(distinct) > 1:
            normed = sorted({normalize_name(x) for x in distinct})
            want[pid] = (distinct, normed, len(normed) == 1)
    got = {
        row.player_id: (list(row.names), list(row.normalized_names), row.resolvable)
        for row in players.player_name_conflicts(spark, root).collect()
    }
    assert got == want


def test_roster_checks_move_whole_rows_once(spark, sf001, capsys):
    known = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        roster_checks(read_table(spark, sf001, "rosters")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", known)
    steps = capsys.readouterr().out.split("\n\n")
    moved = [step for step in steps if re.match(r"\s*\(\d+\) Exchange\b", step)]
    assert moved and not any("xGBuildup#" in step for step in moved)
