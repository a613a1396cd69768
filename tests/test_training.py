"""Training gives one model for one seed, however the rows lie, and its figures cover all rows."""

import numpy as np
import pandas as pd
import pytest

from matchform.ml import network as NN
from matchform.ml import training as TR
from matchform.plans import models


@pytest.fixture(scope="module")
def points():
    """Made-up points: class and value both depend on the sum of the inputs; some rows repeat."""
    rng = np.random.default_rng(2)
    rows = pd.DataFrame(rng.normal(size=(3000, 2)), columns=["a", "b"])
    rows["label"] = (rows.a + rows.b > 0.5).astype(float) + (rows.a + rows.b > -0.5)
    rows["value"] = np.abs(rows.a + rows.b)
    rows["role"] = np.arange(3000) % 5 % 3
    return pd.concat([rows, rows.head(100)])


def both_ways(spark, points):
    return [
        spark.createDataFrame(points).repartition(7),
        spark.createDataFrame(points.iloc[::-1]).coalesce(1),
    ]


def test_classifier_depends_on_rows_and_seed_alone(spark, points):
    nets = [models.train_outcome_network(df, ["a", "b"], epochs=3, seed=5)[3].flat() for df in both_ways(spark, points)]
    assert np.array_equal(*nets)


def test_sample_is_bounded_and_the_same_for_any_partitioning(spark, points):
    (X, y), (X2, y2) = [TR.sample(df, ["a", "b"], "label", seed=1, most=500) for df in both_ways(spark, points)]
    assert 400 < len(y) < 600 and np.array_equal(X, X2) and np.array_equal(y, y2)
    assert len(TR.sample(spark.createDataFrame(points), ["a", "b"], "label", seed=1)[1]) == len(points)


@pytest.mark.parametrize("output", ["softmax", "sigmoid"])
def test_figures_count_all_rows_of_each_role(spark, points, output):
    points = points.assign(label=points.label if output == "softmax" else (points.label > 0).astype(float))
    states = {k: NN.Network.init([2, 3, 3 if output == "softmax" else 1], output, std=0.5, seed=k) for k in (1, 4)}
    found = TR.figures(spark.createDataFrame(points), ["a", "b"], "label", states, "role").toPandas()
    assert len(found) == 6
    for row in found.itertuples():
        part = points[points.role == row.role]
        X, y = part[["a", "b"]].to_numpy(), part.label.to_numpy()
        scores = states[row.state].predict(X)
        guess = scores.argmax(axis=1) if output == "softmax" else scores >= 0.5
        assert (row.rows, row.hits) == (len(part), (guess == y).sum())
        assert np.isclose(row.loss, states[row.state].loss_and_grad(X, y)[0])


def test_value_network_learns_from_blocks_alike(spark, points):
    start = NN.Network.init([2, 20, 1], "linear", std=0.3, seed=3)
    settings = {"passes": 5, "batch": 50, "rate": 0.01, "l2": 0.0, "seed": 9, "blocks": 3}
    fits = [
        TR.fit_values(df, ["a", "b"], "value", "role", start, rounds=12, patience=3, **settings)
        for df in both_ways(spark, points)
    ]
    assert np.array_equal(fits[0][0].flat(), fits[1][0].flat()) and fits[0][1] == fits[1][1]
    unseen = points[points.role == TR.TEST]
    error = fits[0][0].predict(unseen[["a", "b"]].to_numpy()) - unseen.value
    assert (error**2).mean() < 0.05 * unseen.value.var()


def test_full_batch_descent_follows_the_gradient():
    X, y = np.array([[1.0, 0.0], [0.0, 2.0], [1.0, 1.0]]), np.array([1.0, 0.0, 1.0])
    start = NN.Network([np.array([[0.5, -0.5]])], [np.zeros(1)], "sigmoid")
    states = TR.steps_of_descent(start, X, y, steps=5, rate=0.1, every=2)
    assert list(states) == [0, 2, 4, 5]
    w, b = np.array([0.5, -0.5]), 0.0
    for _ in range(5):
        miss = 1 / (1 + np.exp(-(X @ w + b))) - y
        w, b = w - 0.1 * miss @ X / 3, b - 0.1 * miss.mean()
    assert np.allclose(states[5].flat(), [*w, b])


def test_quality_gate_stops_a_useless_model(spark, data_dir, monkeypatch):
    good = {"train_acc": 0.5, "test_acc": 0.5}
    models.check_quality([good], floor=0.51)
    for bad in ({**good, "test_acc": 0.25}, {**good, "train_acc": 0.3}, {**good, "test_acc": float("nan")}):
        with pytest.raises(models.QualityGateError):
            models.check_quality([bad], floor=0.0)
    with pytest.raises(models.QualityGateError):
        models.check_quality([good], floor=0.53)
    monkeypatch.setattr(models, "save_network", lambda *a: pytest.fail("a failing model was saved"))
    monkeypatch.setattr(models, "_majority_floor", lambda data: 0.99)
    with pytest.raises(models.QualityGateError):
        models.outcome_model_training(spark, f"{data_dir}/sf0.001")
