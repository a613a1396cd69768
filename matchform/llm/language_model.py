"""Log-probabilities of texts under an n-gram model of the whole corpus.

The model is a weighted automaton.  Its states are histories of no, one or two
words.  An arc reads one word at the log-probability that the counts give it after
that history; where a state has no arc for a word, a failure arc leads to the next
shorter history at the weight that smoothing leaves for it.  One pass from left to
right carries the state along and adds up weights.

The whole automaton grows with the corpus and fits no single machine.  Texts are
therefore coded in blocks, each block asks for the counts of its own n-grams (see
:mod:`matchform.llm.totals`), and builds just the states and arcs it can reach.

Counts are smoothed towards the shorter history: after a history seen h times, a
word seen c times there has the probability (c + s * p) / (h + s), where p is its
probability after the shorter history and s the strength of smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.tables import stored
from matchform.llm.totals import block_number, key_totals, pack, read_totals, summary, telling_bits, unpack, with_totals
from matchform.llm.words import RangeHasher, mix, words_of

#: Strength of smoothing after one word and after two.
STRENGTHS = (1000.0, 30.0)
#: Text in one block, unless a single text is longer.
BLOCK_BYTES = 1 << 22
#: Words that a lane of the traversal reads; all lanes of a block advance together.
LANE = 256

_WORD = RangeHasher(41)
_END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, with the hashes of the words; number 0 is the end of a text."""
    count = 0
    for batch in batches:
        for words in words_of(batch["text"], size=BLOCK_BYTES):
            hashes, codes, counts = np.unique(words.hashes(_WORD, lower=True), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
            number = np.empty_like(order)
            number[order] = np.arange(1, len(order) + 1)
            own = batch.slice(words.first_row, words.n_rows)
            yield pa.record_batch(
                {
                    "block": pa.array([block_number(count)], pa.int64()),
                    "keys": pa.array([own["key"].to_pylist()], pa.list_(pa.int64())),
                    "learn": pa.array([own["learn"].to_pylist()], pa.list_(pa.bool_())),
                    "lengths": pa.array([pack(np.diff(words.bounds))], pa.binary()),
                    "words": pa.array([hashes[order].tobytes()], pa.binary()),
                    "codes": pa.array([pack(number[codes])], pa.binary()),
                }
            )
            count += 1


class _Stream:
    """The texts of a block in a row: an end, then every text with its own end."""

    def __init__(self, block: pa.RecordBatch) -> None:
        lengths = unpack(block["lengths"][0].as_buffer()).astype(np.int64)
        self.ends = np.cumsum(lengths + 1)
        self.codes = np.zeros(int(self.ends[-1]) + 1 if len(lengths) else 1, dtype=np.int64)
        inside = np.ones(len(self.codes), dtype=bool)
        inside[0] = inside[self.ends] = False
        self.codes[inside] = unpack(block["codes"][0].as_buffer())
        self.learn = np.repeat(np.array(block["learn"][0].as_py(), dtype=bool), lengths + 1)
        self.words = np.concatenate([[_END], np.frombuffer(block["words"][0].as_buffer(), dtype=np.uint64)])
        # Pairs end at every place but the first; triples don't reach across the end of a text.
        self.triples = 2 + np.flatnonzero(self.codes[1:-1] > 0)

    def keys(self, bits: np.uint64) -> list[tuple[np.ndarray, np.ndarray]]:
        """Keys of single words, pairs and triples; ``bits`` says which bits of the latter two count."""
        word = self.words[self.codes]
        pair = mix(word[:-1] * np.uint64(3) + word[1:])
        triple = mix(pair[self.triples - 2] * np.uint64(5) + word[self.triples])
        return [(word[1:], self.learn), (pair & bits, self.learn), (triple & bits, self.learn[self.triples - 1])]


class Automaton:
    """States and arcs for the n-grams of one block.

    State 0 is the empty history, then come all words, then all pairs of words.
    """

    def __init__(
        self, stream: _Stream, bits: np.uint64, totals: list[np.ndarray], distinct: int, total: int, strengths: tuple[float, float]
    ) -> None:
        codes, n_words = stream.codes, len(stream.words)
        # What is no longer needed goes at once: a block has hundreds of thousands of n-grams.
        word, pair, triple = (keys for keys, _ in stream.keys(bits))
        seen = np.zeros(n_words, dtype=np.int64)
        seen[codes[1:][np.unique(word, return_index=True)[1]]] = totals[0]
        del word
        place = stream.triples[np.unique(triple, return_index=True)[1]]
        del triple
        first, pairs = np.unique(pair, return_index=True, return_inverse=True)[1:]  # where each pair ends first, not counting the first place
        del pair
        history, read = pairs[place - 2], pairs[place - 1]
        del pairs
        self.seen, self.n_words = seen, n_words
        share = (seen + 1) / (total + distinct + 1)
        self.base = np.log10(share)

        left, right = codes[first], codes[first + 1]
        after_word = (totals[1] + strengths[0] * share[right]) / (seen[left] + strengths[0])
        known, known_triples = totals[1] > 0, totals[2] > 0
        after_pair = ((totals[2] + strengths[1] * after_word[read]) / (totals[1][history] + strengths[1]))[known_triples]
        history, read, place = history[known_triples], read[known_triples], place[known_triples]

        arcs = np.concatenate([np.arange(n_words), ((1 + left) * n_words + right)[known], (1 + n_words + history) * n_words + codes[place]])
        del history, place, left
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        del arcs
        self.weights = np.concatenate([self.base, np.log10(after_word)[known], np.log10(after_pair)])[order]
        del after_word, after_pair
        word_state = np.where(seen > 0, 1 + np.arange(n_words), 0)
        pair_state = np.where(right > 0, 1 + n_words + np.arange(len(first)), word_state[0])
        self.targets = np.concatenate([word_state, pair_state[known], pair_state[read]])[order]
        del order, read, pair_state
        self.shorter = np.concatenate([np.zeros(1 + n_words, dtype=np.int64), word_state[right]])
        self.failing = np.log10(
            np.concatenate([[1.0], strengths[0] / (seen + strengths[0]), strengths[1] / (totals[1] + strengths[1])])
        )

    def traverse(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of every word but the first, which only sets the state.

        The last two words settle the state, so a lane that starts two words
        early is in the right one when its own words begin.
        """
        n = len(codes) - 1
        starts = np.arange(1, n + 1, LANE)
        state = np.zeros(len(starts), dtype=np.int64)
        out = np.zeros(n + 1)
        for step in range(-2, LANE):
            place = starts + step
            lanes = np.flatnonzero((place >= 0) & (place <= n))
            weight = np.zeros(len(starts))
            todo = lanes
            while len(todo):
                arc = state[todo] * self.n_words + codes[place[todo]]
                at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
                found = self.arcs[at] == arc
                weight[todo[found]] += self.weights[at[found]]
                state[todo[found]] = self.targets[at[found]]
                todo = todo[~found]
                weight[todo] += self.failing[state[todo]]
                state[todo] = self.shorter[state[todo]]
            if step >= 0:
                out[place[lanes]] = weight[lanes]
        return out[1:]


def _scores(block: pa.RecordBatch, bits: np.uint64, distinct: int, total: int, strengths: tuple[float, float]) -> pa.RecordBatch:
    """Scores of the texts of a block that has its totals."""
    stream = _Stream(block)
    automaton = Automaton(stream, bits, [read_totals(block, kind) for kind in range(3)], distinct, total, strengths)
    codes, firsts = stream.codes[1:], np.concatenate([[0], stream.ends[:-1]])
    return pa.record_batch(
        {
            "key": block["keys"].flatten(),
            "n_tokens": pa.array(np.diff(stream.ends, prepend=0)),
            "n_known": pa.array(np.add.reduceat((automaton.seen[codes] > 0).astype(np.int64), firsts)),
            "train_tokens": pa.array(np.full(len(firsts), total, dtype=np.int64)),
            "base_score": pa.array(np.add.reduceat(automaton.base[codes], firsts)),
            "score": pa.array(np.add.reduceat(automaton.traverse(stream.codes), firsts)),
        }
    )


def score_texts(df: DataFrame, strengths: tuple[float, float] = STRENGTHS) -> DataFrame:
    """Score every text with a model of those whose ``learn`` is true.

    ``df`` has ``key`` (a whole number), ``text`` and ``learn``; other columns are
    ignored.  Letters A to Z count as small, and the end of a text is a word of its
    own, so a null or empty text has just that one.  A null ``learn`` is false.
    Repeated rows are learnt from, and scored, as often as they come.

    Returns ``key``, ``n_tokens``, ``n_known`` (words that the model has seen),
    ``train_tokens``, ``base_score`` (each word on its own, one added to its count)
    and ``score``.  Both scores are decimal logarithms.
    """
    own = df.select(F.col("key").cast("long").alias("key"), F.coalesce("learn", F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"))
    schema = "block long, keys array<long>, learn array<boolean>, lengths binary, words binary, codes binary"
    blocks = stored(own.mapInArrow(_blocks, schema), "coded-texts")
    room = blocks.agg(F.coalesce(F.sum(F.octet_length("codes")), F.lit(0))).first()[0]  # about three bytes a word, and three keys
    bits = telling_bits(room)
    totals = key_totals(blocks, lambda block: _Stream(block).keys(bits), room)
    distinct, total = summary(totals)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _scores(batch.slice(i, 1), bits, distinct, total, strengths)

    return with_totals(blocks, totals).mapInArrow(score, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
