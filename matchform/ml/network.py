"""Small feed-forward networks: their mathematics, storage and optimisers.

Training over Spark tables is in :mod:`matchform.ml.training`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


@dataclass
class Network:
    """Weights of a fully connected network with ReLU hidden layers.

    ``output`` is 'softmax' (class scores), 'sigmoid' (one probability) or
    'linear' (one value).  ``weights[i]`` has shape (out, in).  ``shift`` and
    ``scale`` standardise the inputs before the first layer.
    """

    weights: list
    biases: list
    output: str
    shift: np.ndarray | None = None
    scale: np.ndarray | None = None

    @classmethod
    def init(cls, sizes, output, std=0.01, seed=0, shift=None, scale=None):
        rng = np.random.default_rng(seed)
        ws = [rng.normal(0.0, std, size=(o, i)) for i, o in zip(sizes[:-1], sizes[1:])]
        bs = [np.zeros(o) for o in sizes[1:]]
        return cls(ws, bs, output, shift, scale)

    # ------------------------------------------------------------ maths

    def _inputs(self, X):
        if self.shift is not None:
            X = (X - self.shift) / self.scale
        return X

    def forward(self, X):
        acts = [self._inputs(X)]
        for k, (W, b) in enumerate(zip(self.weights, self.biases)):
            z = acts[-1] @ W.T + b
            last = k == len(self.weights) - 1
            acts.append(z if last else np.maximum(z, 0.0))
        return acts

    def predict(self, X):
        out = self.forward(X)[-1]
        if self.output == "sigmoid":
            return 1.0 / (1.0 + np.exp(-out[:, 0]))
        if self.output == "linear":
            return out[:, 0]
        return out

    def loss_and_grad(self, X, y, l2=0.0, with_grad=True):
        """Summed loss over the rows, and the summed gradient (no L2 term)."""
        acts = self.forward(X)
        out = acts[-1]
        if self.output == "softmax":
            top = out.max(axis=1, keepdims=True)
            lse = top[:, 0] + np.log(np.exp(out - top).sum(axis=1))
            loss = float((lse - out[np.arange(len(y)), y.astype(int)]).sum())
            delta = np.exp(out - lse[:, None])
            delta[np.arange(len(y)), y.astype(int)] -= 1.0
        elif self.output == "sigmoid":
            p = np.clip(1.0 / (1.0 + np.exp(-out[:, 0])), 1e-12, 1 - 1e-12)
            loss = float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).sum())
            delta = (p - y)[:, None]
        else:
            err = out[:, 0] - y
            loss = float(0.5 * (err * err).sum())
            delta = err[:, None]
        if not with_grad:
            return loss, None
        gws, gbs = [], []
        for k in range(len(self.weights) - 1, -1, -1):
            gws.insert(0, delta.T @ acts[k])
            gbs.insert(0, delta.sum(axis=0))
            if k:
                delta = (delta @ self.weights[k]) * (acts[k] > 0)
        return loss, gws + gbs

    # ------------------------------------------------------------ storage

    def flat(self):
        return np.concatenate([w.ravel() for w in self.weights] + [b.ravel() for b in self.biases])

    def with_flat(self, vec):
        ws, bs, i = [], [], 0
        for w in self.weights:
            ws.append(vec[i : i + w.size].reshape(w.shape))
            i += w.size
        for b in self.biases:
            bs.append(vec[i : i + b.size].copy())
            i += b.size
        return Network(ws, bs, self.output, self.shift, self.scale)

    def to_json(self):
        return json.dumps(
            {
                "output": self.output,
                "weights": [w.tolist() for w in self.weights],
                "biases": [b.tolist() for b in self.biases],
                "shift": None if self.shift is None else self.shift.tolist(),
                "scale": None if self.scale is None else self.scale.tolist(),
            }
        )

    @classmethod
    def from_json(cls, text):
        d = json.loads(text)

        def arr(v):
            return None if v is None else np.asarray(v, dtype=float)

        return cls(
            [np.asarray(w, dtype=float) for w in d["weights"]],
            [np.asarray(b, dtype=float) for b in d["biases"]],
            d["output"],
            arr(d["shift"]),
            arr(d["scale"]),
        )


# ---------------------------------------------------------------- optimisers


@dataclass
class Adam:
    rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    t: int = 0

    def step(self, vec, grad):
        if self.m is None:
            self.m = np.zeros_like(vec)
            self.v = np.zeros_like(vec)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        mh = self.m / (1 - self.beta1**self.t)
        vh = self.v / (1 - self.beta2**self.t)
        return vec - self.rate * mh / (np.sqrt(vh) + self.eps)


@dataclass
class Sgd:
    rate: float

    def step(self, vec, grad):
        return vec - self.rate * grad


def _flat_grad(grads):
    return np.concatenate([g.ravel() for g in grads])


def _mean_grad(net, X, y, l2):
    _, grads = net.loss_and_grad(X, y)
    g = _flat_grad(grads) / max(len(y), 1)
    if l2:
        # L2 on weights only, as sum(w^2) * l2 / 2 over the batch.
        wvec = np.concatenate([w.ravel() for w in net.weights] + [np.zeros(b.size) for b in net.biases])
        g = g + l2 * wvec / max(len(y), 1)
    return g


def descend(net, X, y, batch, optimizer, seed, l2=0.0):
    """One pass of shuffled mini-batch updates over the given rows."""
    order = np.random.default_rng(seed).permutation(len(y))
    vec = net.flat()
    for start in range(0, len(order), batch):
        idx = order[start : start + batch]
        vec = optimizer.step(vec, _mean_grad(net.with_flat(vec), X[idx], y[idx], l2))
    return net.with_flat(vec)


def descend_whole(net, X, y, rate):
    """One step down the gradient of the mean loss over all given rows."""
    return net.with_flat(net.flat() - rate * _mean_grad(net, X, y, 0.0))


def hits(net, X, y):
    """How many rows get their own class; none for a network that gives values."""
    out = net.predict(X)
    if net.output == "softmax":
        return float((out.argmax(axis=1) == y).sum())
    if net.output == "sigmoid":
        return float(((out >= 0.5) == y).sum())
    return 0.0
