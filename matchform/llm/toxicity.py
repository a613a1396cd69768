"""Toxicity of texts by a subsequence string kernel and a support vector machine.

The kernel compares two words by the triples of characters that they share in
order, gaps allowed; a triple counts less the longer the stretch it spans.  An
insult with characters put in between keeps most of its triples.  Landmarks
(strings typical of toxic sentences) give the Nyström map in which a linear
machine is trained.  A sentence is as toxic as its worst word and a text as its
worst sentence, and the training follows that: of a toxic text only the sentences
that the last round found toxic (the worst one at least) are examples of it, of a
clean text all sentences are examples of clean ones.

A weighted sum of kernels with fixed landmarks is one weight per triple, so
scoring looks up triples and needs no landmark any more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.llm.words import RangeHasher, words_of

#: Texts of each label that a model is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 1_000
LANDMARKS = 48
#: Log-likelihood ratio that a landmark needs, so that chance doesn't make one.
LEAST_WEIGHT = 10.0
DECAY = 0.7
#: Longest stretch of characters that a triple may span.
SPAN = 8
#: Words beyond this length are no longer scaled down, so that padding hides nothing.
SCALED_LENGTH = 12
PENALTY = 10.0
ROUNDS = 5
#: The most frequent insults, which the last fit also sees with a letter put in between.
PADDED_WORDS = 40

_GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_WORD_HASH = RangeHasher(31)
_START = ord("^")  # stands before every word
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])  # marks inside a word don't part its letters


def _scale(lengths: np.ndarray) -> np.ndarray:
    """One over the norm of a word of different characters."""
    n = np.minimum(lengths, SCALED_LENGTH)[:, None]
    spans = np.array([b for _, b in _GAPS])
    return 1 / np.sqrt((np.maximum(n - spans, 0) * DECAY ** (2.0 * spans)).sum(axis=1) + DECAY**4)


def _laid_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the letters and digits of each word, with a start mark before and room for one span after."""
    lengths = ends - starts
    letters = data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))]
    word = np.repeat(np.arange(len(starts)), lengths)[_LETTER[letters]]
    letters = letters[_LETTER[letters]]
    lengths = np.bincount(word, minlength=len(starts))
    firsts = np.cumsum(lengths + SPAN + 1) - (lengths + SPAN + 1)
    out = np.zeros(int((lengths + SPAN + 1).sum()) + SPAN, dtype=np.int32)
    out[firsts] = codes[_START]
    out[firsts[word] + 1 + np.arange(len(word)) - (np.cumsum(lengths) - lengths)[word]] = codes[letters]
    return out, firsts, lengths + 1


def triple_sums(laid_out: np.ndarray, firsts: np.ndarray, weights: np.ndarray, n_codes: int) -> np.ndarray:
    """Per word, the decayed sum of ``weights`` (one row per triple of codes) over its triples."""
    n = len(laid_out) - SPAN
    total = np.zeros((n, *weights.shape[1:]), dtype=np.float32)
    head = laid_out[:n] * n_codes
    for first, last in _GAPS:
        at = (head + laid_out[first : n + first]) * n_codes + laid_out[last : n + last]
        total += np.float32(DECAY**last) * weights[at]
    return np.add.reduceat(total, firsts, axis=0)


@dataclass
class ToxicityModel:
    """Codes of bytes, a weight per triple of codes, and the map from the worst word to a probability."""

    codes: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    intercept: float

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        laid_out, firsts, lengths = _laid_out(data, starts, ends, self.codes)
        n_codes = int(self.codes.max()) + 1
        return triple_sums(laid_out, firsts, self.weights, n_codes) * _scale(lengths) + self.offset

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; texts without words get that of a word that shares nothing."""
        scores = np.full(len(texts), self.offset)
        for words in words_of(texts):
            if len(words.row):
                _, one, kind = np.unique(words.hashes(_WORD_HASH), return_index=True, return_inverse=True)
                own = self.word_scores(words.data, words.starts[one], words.ends[one])[kind]
                full = np.flatnonzero(np.diff(words.bounds))
                worst = np.maximum.reduceat(own, words.bounds[full])
                scores[words.first_row + full] = np.maximum(worst, self.offset)
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.intercept, -500, 500)))


def find_landmarks(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Strings of four characters and more that toxic texts hold far more often than clean ones."""

    def counted(texts: list[set[str]]) -> Counter[str]:
        holding = Counter(w for words in texts for w in words)  # each text counts once per word
        found: Counter[str] = Counter()
        for word, n in holding.items():
            marked = f"^{word}"
            for s in {marked[i : i + size] for size in (4, 5, 6) for i in range(max(1, len(marked) - size + 1))} | {marked[:12]}:
                found[s] += n
        return found

    ours, ordinary = counted(toxic), counted(clean)
    ratio = max(1, len(clean)) / max(1, len(toxic))
    weight = {s: n * np.log(n * ratio / (ordinary[s] + 0.5)) for s, n in ours.items() if n * ratio > 4 * (ordinary[s] + 0.5)}
    weight = {s: value for s, value in weight.items() if value >= LEAST_WEIGHT}
    found: list[str] = []
    for string in sorted(weight, key=lambda s: (-weight[s] * len(s), s)):
        parts = {string[i : i + 3] for i in range(len(string) - 2)}
        if all(2 * sum(part in other for part in parts) < len(parts) for other in found):
            found.append(string)
        if len(found) == LANDMARKS:
            break
    return found


def _fit_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, classes weighted alike, by Newton steps; the last weight is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1.0] * (len(w) - 1) + [1e-6])
    for _ in range(30):
        active = y * (x @ w) < 1
        a, own = x[active], balance[active][:, None]
        new = np.linalg.solve(ridge + PENALTY * a.T @ (own * a), PENALTY * a.T @ (own[:, 0] * y[active]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def fit_toxicity(texts: list[str], toxic: list[bool], share: float) -> ToxicityModel:
    """Fit a model on normalised texts; ``share``, that of toxic texts, is the score where nothing can be learnt."""
    known_texts = dict(zip(texts, toxic, strict=True))  # copies count once
    bags = [[s.split() for s in re.split(r"(?<=[.!?])\s+|\n", text) if s.strip()] for text in known_texts]
    pairs = [(bag, label) for bag, label in zip(bags, known_texts.values(), strict=True) if bag]
    known = [{w for sentence in bag for w in sentence} for bag, _ in pairs]
    labels = np.array([label for _, label in pairs], dtype=bool)
    landmarks = find_landmarks(
        [words for words, label in zip(known, labels, strict=True) if label],
        [words for words, label in zip(known, labels, strict=True) if not label],
    )
    if not landmarks or labels.all():
        prior = min(max(share, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(256, dtype=np.int32), np.zeros(1, dtype=np.float32), 0.0, 1.0, float(np.log(prior / (1 - prior))))

    codes = np.zeros(256, dtype=np.int32)
    used = sorted(set("".join(landmarks).encode()) | {_START})
    codes[used] = np.arange(1, len(used) + 1)
    n_codes = len(used) + 1
    triples = np.zeros((n_codes**3, len(landmarks)), dtype=np.float32)
    for j, landmark in enumerate(landmarks):
        own = codes[np.frombuffer(landmark.encode(), dtype=np.uint8)]
        for i in range(len(own)):
            for first, last in _GAPS:
                if i + last < len(own):
                    triples[(own[i] * n_codes + own[i + first]) * n_codes + own[i + last], j] += DECAY**last
        triples[:, j] /= max(np.linalg.norm(triples[:, j]), 1e-6)
    values, vectors = np.linalg.eigh(triples.T @ triples)
    good = values > 1e-4
    nystroem = vectors[:, good] / np.sqrt(values[good])

    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*known)))}
    features = np.concatenate([_features(part, codes, triples, n_codes) @ nystroem for part in _chunks(list(vocabulary), 4_000)])
    sentences = [[np.array([vocabulary[w] for w in s]) for s in bag] for bag, _ in pairs]
    kernel = features @ np.linalg.pinv(nystroem)
    scores, clear = kernel.max(axis=1), 0.8
    for _ in range(ROUNDS):
        worst = [[own[np.argmax(scores[own])] for own in bag] for bag in sentences]
        examples = []
        for bag in (bag for bag, label in zip(worst, labels, strict=True) if label):
            top = max(bag, key=lambda w: scores[w])
            examples += [w for w in bag if w == top or scores[w] > clear]
        counter = sorted({w for bag, label in zip(worst, labels, strict=True) if not label for w in bag})
        y = np.concatenate([np.ones(len(examples)), -np.ones(len(counter))])
        w = _fit_machine(features[np.concatenate([examples, counter]).astype(int)], y)
        scores, clear = features @ w[:-1] + w[-1], 0.0
    spelling = list(vocabulary)
    insults = [spelling[i] for i, _ in Counter(examples).most_common(PADDED_WORDS)]
    padded = [f"{v[:i]}{letter}{v[i:]}" for v in insults for i, letter in zip(range(2, len(v) - 1), "xaqoze", strict=False)]
    if padded:
        known_words = features[np.concatenate([examples, counter]).astype(int)]
        both = np.concatenate([known_words, _features(padded, codes, triples, n_codes) @ nystroem])
        w = _fit_machine(both, np.concatenate([y, np.ones(len(padded))]))
        scores = features @ w[:-1] + w[-1]
    weights = (triples @ (nystroem @ w[:-1])).astype(np.float32)
    text_scores = np.array([max(scores[own].max() for own in bag) for bag in sentences])
    slope, intercept = _fit_probability(np.maximum(text_scores, w[-1]), labels)
    return ToxicityModel(codes, weights, float(w[-1]), slope, intercept)


def _chunks(items: list[str], size: int) -> Iterator[list[str]]:
    return (items[i : i + size] for i in range(0, len(items), size))


def _features(words: list[str], codes: np.ndarray, triples: np.ndarray, n_codes: int) -> np.ndarray:
    """Kernel of each word with each landmark."""
    encoded = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in encoded])
    starts = np.concatenate([[0], ends[:-1]])
    laid_out, firsts, lengths = _laid_out(np.frombuffer(b"".join(encoded), dtype=np.uint8), starts, ends, codes)
    return triple_sums(laid_out, firsts, triples, n_codes) * _scale(lengths)[:, None]


def _fit_probability(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve over the scores, with softened labels, as if half of the texts were toxic: both errors weigh alike."""
    n, k = len(labels), int(labels.sum())
    target = np.where(labels, (k + 1) / (k + 2), 1 / (n - k + 2))
    x = np.stack([scores, np.ones(n)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w = w + np.clip(step, -5, 5)
    return float(w[0]), float(w[1] - np.log((k + 1) / (n - k + 1)))


def normalised(text: Column) -> Column:
    """Lower case, with single letters that stand apart drawn together."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?<=(^|\s)\S) (?=\S(\s|$))", "")


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on at most ``most`` texts of each label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0, 1
    or null).  Texts are chosen by a hash of their id before any text is read;
    ids and texts that are null, and labels without a text, take no part.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    known = known.join(docs.where(F.col("text").isNotNull()).select("doc_id"), "doc_id", "left_semi")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == label).orderBy(*order).limit(most) for label in (1, 0)]
    toxic = {row["doc_id"]: row["toxic"] == 1 for row in chosen[0].unionAll(chosen[1]).collect()}
    texts = docs.where(F.col("doc_id").isin(list(toxic))).select("doc_id", normalised(F.col("text")).alias("text"))
    rows = sorted(texts.where(F.col("text").isNotNull()).collect())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_toxicity([r["text"] for r in rows], [toxic[r["doc_id"]] for r in rows], share)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, in place of any column of that name.

    The whole text counts.  Null and empty texts get the score of a text
    without any sign of toxicity.  Repeated rows score alike.
    """
    kept = df.drop("score", "_plain")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch["_plain"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], "score"])

    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    return kept.withColumn("_plain", normalised(F.col(text))).mapInArrow(run, schema)
