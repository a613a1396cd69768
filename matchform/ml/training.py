"""Train small networks on tables of any size, in one way for every size.

* **Classifiers** learn from a sample of some ``SAMPLE_ROWS`` training rows (all
  of them, where there are fewer).  A seeded hash of each row's contents decides
  which rows those are and in which order they are used, so a seed gives the same
  model however the table is partitioned.  Losses and hits of every recorded
  state of the network are then counted over all rows, in one pass of Spark.
* **Value networks** learn from all rows.  The same hash deals them to ``BLOCKS``
  partitions; each round, every partition goes on from the current weights, and
  the new ones are the mean of theirs, weighted by rows.  A task holds one Arrow
  batch of rows at a time.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.ml import network as NN
from matchform.session import ship_package

SAMPLE_ROWS = 200_000
BLOCKS = 16
TRAIN, TEST, VALIDATION = 0, 1, 2


def _lot(rows: DataFrame, seed: int) -> Column:
    """A number in [0, 1) drawn for a row by hashing its contents."""
    drawn = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns])
    return F.shiftrightunsigned(drawn, 11) / F.lit(float(2**53))


def standardiser(rows: DataFrame, inputs) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each input over all rows (1 where it is 0).

    Kept to six digits, so that the order in which partitions are summed can't
    change the model.
    """
    row = rows.agg(*[F.avg(c) for c in inputs], *[F.stddev_pop(c) for c in inputs]).first()
    values = np.array([float(f"{v or 0.0:.6g}") for v in row])
    shift, scale = values[: len(inputs)], values[len(inputs) :]
    return shift, np.where(scale == 0, 1.0, scale)


def sample(rows: DataFrame, inputs, label: str, seed: int, most: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and labels of about ``most`` rows, or of all, in the order of their lots."""
    share = most / max(rows.count(), 1)
    drawn = rows.select(_lot(rows, seed).alias("_lot"), *[F.col(c).cast("double") for c in [*inputs, label]])
    chosen = drawn.filter(F.col("_lot") < share).toPandas().to_numpy(dtype=float)
    chosen = chosen[np.lexsort(chosen.T[::-1])]
    return chosen[:, 1:-1], chosen[:, -1]


def epochs_of_batches(net: NN.Network, X, y, epochs: int, batch: int, rate: float, seed: int) -> dict[int, NN.Network]:
    """The network after every epoch of shuffled batches, by epoch from 1."""
    states = {}
    for epoch in range(1, epochs + 1):
        net = states[epoch] = NN.descend(net, X, y, batch, NN.Sgd(rate), [seed, epoch])
    return states


def steps_of_descent(net: NN.Network, X, y, steps: int, rate: float, every: int) -> dict[int, NN.Network]:
    """The network before every ``every``-th full-batch step and after the last, by step from 0."""
    states = {0: net}
    for step in range(1, steps + 1):
        net = NN.descend_whole(net, X, y, rate)
        if step % every == 0 or step == steps:
            states[step] = net
    return states


def figures(rows: DataFrame, inputs, label: str, states: dict[int, NN.Network], role: str | None = None) -> DataFrame:
    """Row count, summed loss and hits of each state of a network, over all rows of each role."""
    ship_package(rows.sparkSession)

    def count(batches):
        for batch in batches:
            for part, group in batch.groupby("role"):
                X, y = group[inputs].to_numpy(dtype=float), group["y"].to_numpy(dtype=float)
                yield pd.DataFrame(
                    [
                        (state, part, len(y), net.loss_and_grad(X, y, with_grad=False)[0], NN.hits(net, X, y))
                        for state, net in states.items()
                    ],
                    columns=["state", "role", "rows", "loss", "hits"],
                )

    inputs = list(inputs)
    part = F.lit(TRAIN) if role is None else F.col(role).cast("int")
    given = rows.select(*inputs, F.col(label).cast("double").alias("y"), part.alias("role"))
    counted = given.mapInPandas(count, "state int, role int, rows bigint, loss double, hits double")
    return counted.groupBy("state", "role").agg(*[F.sum(c).alias(c) for c in ("rows", "loss", "hits")])


def fit_values(
    rows: DataFrame,
    inputs,
    label: str,
    role: str,
    net: NN.Network,
    rounds: int,
    passes: int,
    batch: int,
    rate: float,
    l2: float,
    seed: int,
    tol: float = 0.0,
    patience: int | None = None,
    blocks: int = BLOCKS,
) -> tuple[NN.Network, int]:
    """Train a network for values on all rows of role ``TRAIN``; returns it and its rounds.

    A round makes ``passes`` passes over each block.  With ``patience``, training
    stops once the mean loss of the ``VALIDATION`` rows (of the training rows, if
    there are none) has not fallen by ``tol`` for that many rounds, and the best
    state is returned; without it, the state after all ``rounds``.
    """
    ship_package(rows.sparkSession)
    inputs = list(inputs)
    dealt = rows.filter(F.col(role) != TEST).withColumn("_lot", _lot(rows, seed))
    dealt = dealt.select("_lot", *inputs, F.col(label).cast("double").alias("y"), F.col(role).alias("role"))
    dealt = dealt.repartition(blocks, "_lot").sortWithinPartitions("_lot", *inputs, "y").persist()
    adam = NN.Adam(rate, m=np.zeros_like(net.flat()), v=np.zeros_like(net.flat()))
    best, least, stale = (net, 0), math.inf, 0
    for turn in range(rounds):

        def go_on(batches, net=net, adam=adam, turn=turn):
            start, own = net, replace(adam)
            trained, losses = 0, np.zeros(4)
            for data in batches:
                X, y, kind = data[inputs].to_numpy(dtype=float), data["y"].to_numpy(), data["role"].to_numpy()
                for k, part in enumerate((TRAIN, VALIDATION)):
                    chosen = kind == part
                    losses[2 * k] += chosen.sum()
                    losses[2 * k + 1] += start.loss_and_grad(X[chosen], y[chosen], with_grad=False)[0]
                X, y = X[kind == TRAIN], y[kind == TRAIN]
                trained += len(y)
                for k in range(passes if len(y) else 0):
                    net = NN.descend(net, X, y, batch, own, [seed, turn, k], l2)
            yield pd.DataFrame(
                {"rows": [trained], "steps": [own.t], "losses": [losses], "state": [np.concatenate([net.flat(), own.m, own.v])]}
            )

        parts = dealt.mapInPandas(go_on, "rows bigint, steps int, losses array<double>, state array<double>").collect()
        n, loss, held, held_loss = np.sum([p["losses"] for p in parts], axis=0)
        loss = held_loss / held if held else loss / max(n, 1)
        if loss < least - tol:
            best, least, stale = (net, turn), loss, 0
        else:
            stale += 1
        if not n or patience is not None and stale >= patience:
            break
        mean = np.sum([p["rows"] * np.array(p["state"]) for p in parts], axis=0) / n
        weights, m, v = np.split(mean, 3)
        net, adam = net.with_flat(weights), NN.Adam(rate, m=m, v=v, t=max(p["steps"] for p in parts))
    dealt.unpersist()
    return best if patience is not None else (net, rounds)
