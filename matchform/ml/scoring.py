"""Score a fixed outcome network with column expressions, inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def network_scores(features: Sequence[str], weights, biases, shift=None, scale=None) -> Column:
    """Class scores of a ReLU network as an ``array<double>`` column.

    ``weights[i]`` is a list of rows (out x in); hidden layers use ReLU and
    the last layer is linear.  Optional ``shift``/``scale`` standardise the
    inputs first.
    """
    current = []
    for i, name in enumerate(features):
        x = F.col(name).cast("double")
        if shift is not None:
            x = (x - F.lit(float(shift[i]))) / F.lit(float(scale[i]))
        current.append(x)
    for layer, (W, b) in enumerate(zip(weights, biases)):
        nxt = []
        for row, bias in zip(W, b):
            z = F.lit(float(bias))
            for w, x in zip(row, current):
                z = z + F.lit(float(w)) * x
            last = layer == len(weights) - 1
            nxt.append(z if last else F.greatest(z, F.lit(0.0)))
        current = nxt
    return F.array(*current)


def predicted_class(scores: Column) -> Column:
    """Index of the largest score; ties go to the lowest class."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def cross_entropy(scores: Column, label: Column) -> Column:
    """log(sum_j exp(s_j)) - s_label, computed stably."""
    top = F.array_max(scores)
    lse = top + F.log(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - top)))
    return lse - F.element_at(scores, label + 1)


def binary_cost(p: Column, label: Column, margin: float = 1e-15) -> Column:
    """Cross-entropy of the probability ``p`` of label 1, kept off 0 and 1 so that it stays finite."""
    held = F.greatest(F.lit(margin), F.least(F.lit(1.0 - margin), p))
    return -label * F.log(held) - (1 - label) * F.log(1 - held)


def softmax(scores: Column) -> Column:
    top = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - top))
    return F.transform(scores, lambda s: F.exp(s - top) / total)
