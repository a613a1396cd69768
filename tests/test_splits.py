"""Split laws: units stay together, sizes are exact, the seed decides membership."""

import math

import pytest
from pyspark.sql import functions as F

from matchform.operators import prep as PR


def units(spark, n_matches=57, single_rows=13):
    # Made-up model rows: pairs sharing a match id and rows without one.
    rows = [(m, 100 + i, f"2020-01-{1 + m % 28:02d} 15:00:00") for m in range(n_matches) for i in range(2)]
    rows += [(None, 500 + i, f"2021-02-{1 + i % 27:02d} 18:00:00") for i in range(single_rows)]
    df = spark.createDataFrame(rows, "matchId long, team_id long, dt string")
    return df.withColumn("datetime", F.to_timestamp("dt")).drop("dt")


@pytest.mark.parametrize("parts", [1, 5])
def test_train_test_exact_and_stable(spark, parts):
    df = units(spark).repartition(parts)
    out = PR.exact_split(df, PR.unit_key(), 42, PR.train_test_counts(0.8), ["train", "test"]).toPandas()
    key = out.matchId.astype("string").fillna("t" + out.team_id.astype(str))
    assert out.groupby(key).split.nunique().max() == 1
    u = key.nunique()
    assert out.groupby(key).split.first().eq("train").sum() == math.floor(0.8 * u)
    again = PR.exact_split(units(spark).repartition(3), PR.unit_key(), 42, PR.train_test_counts(0.8), ["train", "test"]).toPandas()
    a = dict(zip(zip(out.team_id, out.matchId.fillna(-1)), out.split))
    b = dict(zip(zip(again.team_id, again.matchId.fillna(-1)), again.split))
    assert a == b


def test_train_val_test_sizes(spark):
    df = units(spark)
    out = PR.exact_split(df, PR.unit_key(), 23, PR.train_val_test_counts(), ["train", "validation", "test"]).toPandas()
    key = out.matchId.astype("string").fillna("t" + out.team_id.astype(str))
    per_unit = out.groupby(key).split.first()
    u = len(per_unit)
    held = math.ceil(0.2 * u)
    test = math.ceil(0.5 * held)
    assert per_unit.eq("test").sum() == test
    assert per_unit.eq("validation").sum() == held - test
    assert per_unit.eq("train").sum() == u - held
