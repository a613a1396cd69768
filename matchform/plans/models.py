"""Model jobs: examples, splits, preprocessing, baselines, fixed-weight scoring and fits.

Outcome models predict a row's result class (0 loss, 1 draw, 2 win) from
pre-match features; goal models explain goals scored from in-match figures.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.columns import flip_side, result_from_margin
from matchform.ml import linear as LIN
from matchform.ml import network as NN
from matchform.ml import scoring as SC
from matchform.ml import training as TR
from matchform.operators import prep as PR
from matchform.plans.features import feature_table
from matchform.session import new_work_dir
from matchform.sources import loads
from matchform.sources.sinks import read_features
from matchform.sources.tables import read_table

OUTCOME_INPUTS = PR.FORM_FEATURES + PR.SIDE_SLOTS
FIT_SEASON_LAST = 2019
EPOCHS_A_ROUND = 5  # of the goal network, between two means of its weights

# Example outcome-network weights for fixed-weight scoring: W1 (3 x 8), b1 (3),
# W2 (3 x 3), b2 (3).  Values are exact in binary so engines agree closely.
DEFAULT_OUTCOME_WEIGHTS = {
    "W1": [
        [0.5, 0.25, -0.375, -0.5, -0.25, 0.375, 0.125, 0.25],
        [-0.5, -0.25, 0.375, 0.5, 0.25, -0.375, 0.25, 0.125],
        [0.125, 0.125, 0.125, 0.125, 0.125, 0.125, 0.375, 0.375],
    ],
    "b1": [0.125, 0.125, 0.5],
    "W2": [[-1.0, 1.0, 0.25], [0.0, 0.0, 0.5], [1.0, -1.0, 0.25]],
    "b2": [0.0, 0.125, 0.0],
}
# Example linear goals model for the fixed-coefficient fit report.
DEFAULT_GOAL_MODEL = {
    "intercept": 0.25,
    "deep": 0.03125,
    "ppda_att": -0.001953125,
    "ppda_def": 0.015625,
    "npxG": 0.875,
    "h_a_a": -0.0625,
    "h_a_h": 0.0625,
}


class QualityGateError(RuntimeError):
    """A trained model did not reach the required accuracy."""


# ------------------------------------------------------------------ rows


def stored_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written once to a fresh work folder and read back.

    Jobs that read the table several times (splits, fits, iterations) use
    this copy, so the feature plan runs once and later stages start from a
    short lineage.
    """
    table = feature_table(spark, root)
    path = new_work_dir(spark, "features")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def training_examples(spark: SparkSession, root: str, leagues=None, seasons=None, table: DataFrame | None = None) -> DataFrame:
    """Model rows of the recent-form preset: six form features, side slots and label."""
    table = feature_table(spark, root) if table is None else table
    rows = PR.model_rows(table, PR.FORM_FEATURES, leagues, seasons)
    return rows.select(
        "team_id", "datetime", "matchId", "league", "season", *PR.FORM_FEATURES, *PR.SIDE_SLOTS, "label"
    )


def train_test_assignment(spark: SparkSession, root: str, seed: int = 42, train: float = 0.8) -> DataFrame:
    """80/20 split of the model rows by match, exact in size and reproducible by seed."""
    rows = training_examples(spark, root, table=stored_feature_table(spark, root))
    out = PR.exact_split(rows, PR.unit_key(), seed, PR.train_test_counts(train), ["train", "test"])
    return out.select("team_id", "datetime", "matchId", "split")


def train_val_test_assignment(spark: SparkSession, root: str, seed: int = 23) -> DataFrame:
    """80/10/10 split of the model rows by match; held-out sizes round up."""
    rows = training_examples(spark, root, table=stored_feature_table(spark, root))
    out = PR.exact_split(rows, PR.unit_key(), seed, PR.train_val_test_counts(), ["train", "validation", "test"])
    return out.select("team_id", "datetime", "matchId", "split")


def feature_preprocessing(spark: SparkSession, root: str, last_fit_season: int = FIT_SEASON_LAST) -> DataFrame:
    """Impute, scale and encode the form features, fitted on seasons up to ``last_fit_season``."""
    table = stored_feature_table(spark, root)
    role = F.when(F.col("season") <= last_fit_season, "fit").otherwise("apply")
    fitted = PR.fit_preprocessing(table.filter(role == "fit"), PR.FORM_FEATURES)
    out = table.select(
        "team_id", "datetime", "matchId", "season", role.alias("role"), fitted.features(F.col("h_a")).alias("features")
    )
    return out


def outcome_majority_baseline(spark: SparkSession, root: str, last_fit_season: int = FIT_SEASON_LAST) -> DataFrame:
    """Accuracy of always predicting the most common training outcome."""
    rows = training_examples(spark, root).filter(F.col("label").isNotNull())
    is_train = F.col("season") <= last_fit_season
    counts = rows.groupBy("label").agg(
        F.count_if(is_train).alias("_tr"), F.count_if(~is_train).alias("_te")
    )
    best = counts.agg(
        F.max_by("label", F.struct(F.col("_tr"), -F.col("label"))).alias("majority_label"),
        F.sum("_tr").alias("train_rows"),
        F.sum("_te").alias("test_rows"),
        F.max_by(F.col("_tr"), F.struct(F.col("_tr"), -F.col("label"))).alias("_hit_tr"),
        F.max_by(F.col("_te"), F.struct(F.col("_tr"), -F.col("label"))).alias("_hit_te"),
    )
    return best.select(
        F.col("majority_label").cast("int"),
        F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        (F.col("_hit_tr") / F.col("train_rows")).alias("train_acc"),
        (F.col("_hit_te") / F.col("test_rows")).alias("test_acc"),
    )


# ------------------------------------------------------------------ fixed weights


def _fixed_scores(weights=None):
    w = weights or DEFAULT_OUTCOME_WEIGHTS
    return SC.network_scores(OUTCOME_INPUTS, [w["W1"], w["W2"]], [w["b1"], w["b2"]])


def outcome_scores_fixed_weights(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """Class scores and predicted class of every model row under given network weights."""
    rows = training_examples(spark, root).withColumn("scores", _fixed_scores(weights))
    return rows.select(
        "team_id", "datetime", "matchId", "scores", SC.predicted_class(F.col("scores")).alias("predicted"), "label"
    )


def outcome_metrics_fixed_weights(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """Accuracy and mean cross-entropy of given network weights over labelled model rows."""
    rows = training_examples(spark, root).filter(F.col("label").isNotNull())
    scored = rows.withColumn("scores", _fixed_scores(weights))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((SC.predicted_class(F.col("scores")) == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(SC.cross_entropy(F.col("scores"), F.col("label"))).alias("cross_entropy"),
    )


# Example win-probability model: a logistic curve over in-match figures.
DEFAULT_WIN_MODEL = {"intercept": -2.2, "npxG": 0.9, "deep": 0.05, "home": 0.3}


def win_cost_fixed_weights(spark: SparkSession, root: str, model: dict | None = None) -> DataFrame:
    """Binary cross-entropy and accuracy of a given win-probability model per league and season."""
    m = model or DEFAULT_WIN_MODEL
    rows = loads.team_rows(read_table(spark, root, "team_matches")).na.drop(subset=["deep", "npxG"])
    home = F.when(F.col("h_a") == "h", m["home"]).otherwise(0.0)
    z = m["intercept"] + m["npxG"] * F.col("npxG") + m["deep"] * F.col("deep") + home
    scored = rows.withColumn("p", 1 / (1 + F.exp(-z)))
    return scored.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(SC.binary_cost(F.col("p"), F.col("wins"))).alias("cost"),
        F.avg(((F.col("wins") == 1) == (F.col("p") >= 0.5)).cast("double")).alias("accuracy"),
    )


# ------------------------------------------------------------------ goal models


def goal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct team rows with the goal model's inputs present."""
    rows = loads.team_rows(read_table(spark, root, "team_matches"))
    rows = rows.withColumns(PR.side_slots(F.col("h_a")))
    return rows.na.drop(subset=["deep", "ppda_att", "ppda_def", "npxG", "scored"])


def opponent_view(rows: DataFrame) -> DataFrame:
    """A team row as its opponent sees it: side flipped, allowed figures as own."""
    flipped = flip_side(F.col("h_a"))
    return rows.select(
        "team_id",
        "datetime",
        flipped.alias("h_a"),
        F.col("deep_allowed").alias("deep"),
        F.col("ppda_allowed_att").alias("ppda_att"),
        F.col("ppda_allowed_def").alias("ppda_def"),
        F.col("npxGA").alias("npxG"),
        F.col("missed").alias("scored"),
    )


def opponent_perspective_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct team row rewritten as the opponent would see it."""
    return opponent_view(loads.team_rows(read_table(spark, root, "team_matches")))


def _save_rows(spark: SparkSession, rows, schema: str, name: str) -> str:
    path = new_work_dir(spark, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def goal_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares goals model on in-match figures; fitted value of every used row.

    The coefficients are saved beside the work root.
    """
    rows = goal_rows(spark, root)
    model = LIN.fit_ols(rows, PR.GOAL_FEATURES, "scored")
    _save_rows(spark, model.to_rows(), "term string, coefficient double", "goal-model")
    return rows.select("team_id", "datetime", "h_a", "scored", model.predict_col().alias("predicted"))


def goal_r2_fixed_coefficients(spark: SparkSession, root: str, model: dict | None = None) -> DataFrame:
    """Coefficient of determination per league of a given linear goals model."""
    m = model or DEFAULT_GOAL_MODEL
    lm = LIN.LinearModel(PR.GOAL_FEATURES, m["intercept"], [m[c] for c in PR.GOAL_FEATURES])
    rows = goal_rows(spark, root)
    return LIN.r2(rows, "scored", lm.predict_col(), by=["league"]).select("league", "rows", "r2")


def goal_model_evaluation(spark: SparkSession, root: str, band: float = 0.5) -> DataFrame:
    """Explain results with the least-squares goals model seen from both sides.

    Goals for come from the row's own figures, goals against from the same
    model on the opponent's view (side flipped, allowed figures as own); their
    difference gives a predicted result that is compared with the actual one.
    ``rows`` counts the rows whose opponent view is complete; ``r2`` is the
    own-view fit over every fitted row.  One aggregation pass after the fit.
    """
    rows = goal_rows(spark, root)
    model = LIN.fit_ols(rows, PR.GOAL_FEATURES, "scored")
    opp = flip_side(F.col("h_a"))
    rows = rows.withColumns(
        {"_opp_a": F.when(opp == "a", 1).otherwise(0), "_opp_h": F.when(opp == "h", 1).otherwise(0)}
    )
    view = ["deep_allowed", "ppda_allowed_att", "ppda_allowed_def", "npxGA", "_opp_a", "_opp_h"]
    goals_for = model.predict_col()
    goals_against = LIN.LinearModel(view, model.intercept, model.coefficients).predict_col()
    complete = F.lit(True)
    for c in view[:4]:
        complete = complete & F.col(c).isNotNull()
    hit = (result_from_margin(goals_for, goals_against, band) == F.col("result")).cast("double")
    err = F.col("scored") - goals_for
    agg = rows.agg(
        F.count_if(complete).alias("rows"),
        F.avg(F.when(complete, hit)).alias("_share"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("scored") * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "rows",
        F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"),
        (100.0 * F.col("_share")).alias("agreement_pct"),
    )


def encoded_training_rows(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    leagues=None,
    seasons=None,
    numeric=tuple(PR.TOTAL_FEATURES),
    categorical=("h_a", "season"),
    target: str = "scored",
) -> DataFrame:
    """Model rows from a stored feature table, for any numeric, categorical and target columns.

    ``table`` is the folder of the feature table; without it, one is built and
    stored first.
    """
    stored = stored_feature_table(spark, root) if table is None else read_features(spark, table)
    rows = PR.encode_rows(PR.filter_scope(stored, leagues, seasons), numeric, categorical, target)
    return rows.select("team_id", "datetime", "matchId", "features", "target")


# ------------------------------------------------------------------ networks


def save_network(spark: SparkSession, net: NN.Network, path: str) -> None:
    """Store the weights as one JSON text row; reloading gives identical scores."""
    spark.createDataFrame([(net.to_json(),)], "model string").coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> NN.Network:
    return NN.Network.from_json(spark.read.parquet(path).first()[0])


def network_score_column(net: NN.Network, inputs) -> F.Column:
    """Scores of a saved softmax network as a column expression."""
    return SC.network_scores(
        inputs,
        [w.tolist() for w in net.weights],
        [b.tolist() for b in net.biases],
        None if net.shift is None else net.shift.tolist(),
        None if net.scale is None else net.scale.tolist(),
    )


def _split_rows(spark: SparkSession, root: str, numeric, seed: int) -> DataFrame:
    """Labelled feature rows with complete ``numeric`` inputs, split 80/20 by match."""
    rows = PR.model_rows(stored_feature_table(spark, root), numeric).filter(F.col("label").isNotNull())
    split = PR.exact_split(rows, PR.unit_key(), seed, PR.train_test_counts(0.8), ["train", "test"])
    return split.withColumn("_test", (F.col("split") == "test").cast("int"))


def _majority_floor(data: DataFrame) -> float:
    """Test share of the most common training label (ties: the smaller label)."""
    counts = data.groupBy("label").agg(
        F.count_if(F.col("_test") == 0).alias("_tr"), F.count_if(F.col("_test") == 1).alias("_te")
    )
    row = counts.agg(
        F.max_by("_te", F.struct(F.col("_tr"), -F.col("label"))).alias("hit"), F.sum("_te").alias("n")
    ).first()
    return (row["hit"] or 0) / row["n"] if row["n"] else 0.0


def train_outcome_network(
    rows: DataFrame,
    inputs,
    hidden=(3,),
    batch=200,
    rate=0.5,
    epochs=30,
    seed=7,
    init_std=0.01,
) -> dict[int, NN.Network]:
    """The softmax network after every epoch on ``rows`` (a sample of them, where they are many)."""
    shift, scale = TR.standardiser(rows, inputs)
    net = NN.Network.init([len(inputs), *hidden, 3], "softmax", std=init_std, seed=seed, shift=shift, scale=scale)
    X, y = TR.sample(rows, inputs, "label", seed)
    return TR.epochs_of_batches(net, X, y, epochs, batch, rate, seed)


def training_history(data: DataFrame, inputs, states: dict[int, NN.Network]) -> list[dict]:
    """Loss and accuracy after every epoch, over all training and all test rows of ``data``."""
    found = {(r["state"], r["role"]): r for r in TR.figures(data, inputs, "label", states, "_test").collect()}
    history = []
    for epoch in sorted(states):
        train, test = found.get((epoch, TR.TRAIN)), found.get((epoch, TR.TEST))
        history.append(
            {
                "epoch": epoch,
                "train_rows": train["rows"] if train else 0,
                "test_rows": test["rows"] if test else 0,
                "train_loss": train["loss"] / train["rows"] if train else math.nan,
                "train_acc": train["hits"] / train["rows"] if train else math.nan,
                "test_acc": test["hits"] / test["rows"] if test else math.nan,
            }
        )
    return history


def _fit_split(data: DataFrame, inputs, **settings) -> tuple[NN.Network, list[dict]]:
    """Train on the training part of split rows; returns the last network and its history."""
    states = train_outcome_network(data.filter(F.col("_test") == TR.TRAIN), inputs, **settings)
    return states[max(states)], training_history(data, inputs, states)


def check_quality(history, floor: float, minimum: float = 0.3, slack: float = 0.02) -> None:
    """Fail unless final train and test accuracy lie in (minimum, 1] and test beats the floor."""
    last = history[-1]
    ok = minimum < last["train_acc"] <= 1 and minimum < last["test_acc"] <= 1
    ok = ok and last["test_acc"] >= floor - slack
    if not ok:
        raise QualityGateError(f"accuracy gate not met: {last} (majority floor {floor:.3f})")


def outcome_model_training(spark: SparkSession, root: str, seed: int = 7, out: str | None = None) -> DataFrame:
    """Train the win/draw/loss network on form features, gate its accuracy, save it and its history.

    The network maps the eight inputs through three ReLU units to three
    class scores; shuffled batches of 200 at rate 0.5 for 30 epochs.
    Returns the per-epoch history; the model is at ``<out>/model``.
    """
    out = out or new_work_dir(spark, "outcome-model")
    data = _split_rows(spark, root, PR.FORM_FEATURES, seed).persist()
    net, history = _fit_split(data, OUTCOME_INPUTS, seed=seed)
    check_quality(history, _majority_floor(data))
    data.unpersist()
    save_network(spark, net, f"{out}/model")
    rows = [(h["epoch"], h["train_loss"], h["train_acc"], h["test_acc"]) for h in history]
    hist = spark.createDataFrame(rows, "epoch int, train_loss double, train_acc double, test_acc double")
    hist.coalesce(1).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def softmax_outcome_fit(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Linear softmax classifier on the form features (rate 0.2, batches of 100, 30 epochs)."""
    data = _split_rows(spark, root, PR.FORM_FEATURES, seed).persist()
    net, history = _fit_split(data, OUTCOME_INPUTS, hidden=(), batch=100, rate=0.2, seed=seed)
    save_network(spark, net, new_work_dir(spark, "softmax-model"))
    data.unpersist()
    last = history[-1]
    return spark.createDataFrame(
        [(last["train_rows"], last["test_rows"], last["train_acc"], last["test_acc"])],
        "train_rows bigint, test_rows bigint, train_acc double, test_acc double",
    )


def season_forward_evaluation(spark: SparkSession, root: str, table: str | None = None, seed: int = 7) -> DataFrame:
    """Judge the outcome model season by season, trained on nothing but the seasons before.

    All trainings read one stored feature table (``table``, or one that is built
    first).  ``majority_acc`` is the share of the class most common in training.
    """
    stored = stored_feature_table(spark, root) if table is None else read_features(spark, table)
    rows = PR.model_rows(stored, PR.FORM_FEATURES).filter(F.col("label").isNotNull())
    seasons = [r[0] for r in rows.select("season").distinct().orderBy("season").collect()]
    results = []
    for season in seasons[1:]:
        data = rows.filter(F.col("season") <= season).withColumn("_test", (F.col("season") == season).cast("int"))
        states = train_outcome_network(rows.filter(F.col("season") < season), OUTCOME_INPUTS, seed=seed)
        net = states[max(states)]
        tested = data.filter(F.col("_test") == 1).withColumn("scores", network_score_column(net, OUTCOME_INPUTS))
        figures = tested.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg((SC.predicted_class(F.col("scores")) == F.col("label")).cast("double")).alias("acc"),
            F.avg(SC.cross_entropy(F.col("scores"), F.col("label"))).alias("loss"),
        ).first()
        train_rows = data.filter(F.col("_test") == 0).count()
        results.append((season, train_rows, figures["rows"], _majority_floor(data), figures["acc"], figures["loss"]))
    return spark.createDataFrame(
        results, "season int, train_rows bigint, test_rows bigint, majority_acc double, test_acc double, test_loss double"
    )


PRESETS = {
    "season_totals": {"numeric": PR.TOTAL_FEATURES, "batch": 100, "rate": 0.2, "epochs": 30},
    "recent_form": {"numeric": PR.FORM_FEATURES, "batch": 200, "rate": 0.5, "epochs": 30},
}


def outcome_preset_comparison(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Train the outcome network under both feature presets on one split and compare accuracy."""
    table = stored_feature_table(spark, root)
    rows = PR.model_rows(table, []).filter(F.col("label").isNotNull())
    split = PR.exact_split(rows, PR.unit_key(), seed, PR.train_test_counts(0.8), ["train", "test"])
    split = split.withColumn("_test", (F.col("split") == "test").cast("int")).persist()
    results = []
    for name, p in PRESETS.items():
        data = split.na.drop(subset=p["numeric"])
        _, history = _fit_split(
            data, p["numeric"] + PR.SIDE_SLOTS, batch=p["batch"], rate=p["rate"], epochs=p["epochs"], seed=seed
        )
        last = history[-1]
        results.append((name, last["train_rows"] + last["test_rows"], last["train_acc"], last["test_acc"]))
    split.unpersist()
    return spark.createDataFrame(results, "preset string, rows bigint, train_acc double, test_acc double")


def _goal_split(spark: SparkSession, root: str, seed: int) -> DataFrame:
    """Goal rows split 80/20; a tenth of the training rows is set aside to decide when to stop."""
    rows = goal_rows(spark, root)
    keys = ("team_id", "datetime", "h_a", "scored", "missed", "deep", "npxG", "xG", "xGA", "ppda_att", "ppda_def")
    unit = F.concat_ws("|", *[F.col(c).cast("string") for c in keys])
    split = PR.exact_split(rows, unit, seed, PR.train_test_counts(0.8), ["train", "test"])
    held = F.pmod(F.xxhash64(F.lit(seed + 1), unit), F.lit(10)) == 0
    role = F.when(F.col("split") == "test", 1).when(held, 2).otherwise(0)
    return split.withColumn("_test", role)


def _r2(rows: DataFrame, net: NN.Network) -> tuple[int, float | None]:
    """Row count, and share of the spread of goals that the network explains."""
    found = TR.figures(rows, PR.GOAL_FEATURES, "scored", {0: net}).first()
    spread = rows.agg((F.var_pop("scored") * F.count("scored")).alias("v")).first()["v"]
    # The network's loss is half the squared error.
    return (found["rows"] if found else 0), (1.0 - 2.0 * found["loss"] / spread if spread else None)


def goal_network_fit(
    spark: SparkSession, root: str, seed: int = 11, max_epochs: int = 50_000, tol: float = 1e-4, patience: int = 10
) -> DataFrame:
    """Two-layer (100, 50) ReLU regression network for goals; r2 on training and held-out rows.

    Adam updates on batches of up to 200 rows with an L2 penalty of 0.01.  A first
    training leaves out a tenth of the training rows and finds how many epochs
    (at most ``max_epochs``) pass before their loss stops falling by ``tol`` for
    ``patience`` epochs; a second one runs that long on all training rows.
    """
    data = _goal_split(spark, root, seed).persist()
    train, test = data.filter(F.col("_test") != TR.TEST), data.filter(F.col("_test") == TR.TEST)
    shift, scale = TR.standardiser(train, PR.GOAL_FEATURES)
    start = NN.Network.init([len(PR.GOAL_FEATURES), 100, 50, 1], "linear", std=0.1, seed=seed, shift=shift, scale=scale)
    settings = {"passes": EPOCHS_A_ROUND, "batch": 200, "rate": 0.001, "l2": 0.01, "seed": seed}
    _, rounds = TR.fit_values(
        train, PR.GOAL_FEATURES, "scored", "_test", start,
        rounds=max_epochs // EPOCHS_A_ROUND, tol=tol, patience=max(patience // EPOCHS_A_ROUND, 1), **settings,
    )
    whole = train.withColumn("_test", F.lit(TR.TRAIN))
    net, _ = TR.fit_values(whole, PR.GOAL_FEATURES, "scored", "_test", start, rounds=rounds, **settings)
    (n_tr, r2_tr), (n_te, r2_te) = _r2(train, net), _r2(test, net)
    data.unpersist()
    return spark.createDataFrame(
        [(n_tr, n_te, r2_tr, r2_te)], "train_rows bigint, test_rows bigint, train_r2 double, test_r2 double"
    )


def binary_network_fit(
    spark: SparkSession, root: str, seed: int = 3, steps: int = 3000, rate: float = 0.0075
) -> DataFrame:
    """Win/no-win network (7 ReLU units, sigmoid output) by full-batch gradient descent.

    Records the mean cross-entropy over all rows before every hundredth step and
    after the last one.  The steps use a sample of the rows, where they are many.
    """
    rows = goal_rows(spark, root).filter(F.col("wins").isNotNull()).persist()
    shift, scale = TR.standardiser(rows, PR.GOAL_FEATURES)
    net = NN.Network.init([len(PR.GOAL_FEATURES), 7, 1], "sigmoid", std=0.01, seed=seed, shift=shift, scale=scale)
    X, y = TR.sample(rows, PR.GOAL_FEATURES, "wins", seed)
    states = TR.steps_of_descent(net, X, y, steps, rate, every=100)
    costs = TR.figures(rows, PR.GOAL_FEATURES, "wins", states)
    return costs.select(F.col("state").alias("step"), (F.col("loss") / F.col("rows")).alias("cost"))
