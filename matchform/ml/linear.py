"""Ordinary least squares from one aggregation pass.

The normal equations need only X'X and X'y, which are sums over rows, so one
partially aggregated Spark job computes them for any number of rows.  The
minimum-norm solution comes from the pseudo-inverse of X'X (eigenvalues below
a relative cut-off count as zero), which handles collinear columns such as two
one-hot columns beside an intercept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    features: list
    intercept: float
    coefficients: list

    def predict_col(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(coef)) * F.col(name)
        return expr

    def to_rows(self):
        return [("intercept", float(self.intercept))] + [
            (n, float(c)) for n, c in zip(self.features, self.coefficients)
        ]


def fit_ols(df: DataFrame, features: Sequence[str], target: str, rcond: float = 1e-10) -> LinearModel:
    """Least squares of ``target`` on ``features`` plus an intercept (minimum-norm)."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    k = len(cols)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]))
    y = F.col(target).cast("double")
    aggs += [F.sum(cols[i] * y) for i in range(k)]
    row = df.agg(*aggs).first()
    xtx = np.zeros((k, k))
    pos = 0
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[pos] or 0.0
            pos += 1
    xty = np.array([row[pos + i] or 0.0 for i in range(k)])
    beta = np.linalg.pinv(xtx, rcond=rcond, hermitian=True) @ xty
    return LinearModel(list(features), float(beta[0]), [float(b) for b in beta[1:]])


def r2(df: DataFrame, actual: str, predicted: Column, by: Sequence[str] = ()) -> DataFrame:
    """1 - SSE / SST per group (NULL when SST is 0), with the row count."""
    err = F.col(actual) - predicted
    g = df.groupBy(*by) if by else df.groupBy()
    agg = g.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(actual)) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *by, "rows", F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2")
    )
