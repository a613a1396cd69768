"""Phrases whose words belong together, from a parse of the corpus into shared chunks.

Texts are cut where their own words say so: a chunk begins at a word whose hash
ends in zeros, so equal stretches fall into equal chunks wherever they stand, and
it runs on into the next chunk by as many words as a phrase can still need.  The
dictionary of chunks, each with the number of times the parse uses it, replaces
the corpus: a passage copied a thousand times is looked at once.  A phrase counts
for the chunk that its first word belongs to, so overlaps count once.

Rare phrases can't qualify and are most of all.  Hashed totals (see
:mod:`matchform.llm.totals`), which are never too small, sort them out before the
rest is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.tables import stored
from matchform.llm.totals import block_number, key_totals, read_totals, telling_bits, with_totals
from matchform.llm.words import ASCII_LOWER, RangeHasher, mix, words_of

#: Words of the longest phrase.
LONGEST = 3
LEAST_COUNT = 10
MOST_PHRASES = 2000
#: A longer phrase this often, in percent of a shorter one inside it, takes its place.
PERCENT = 50
#: One word in so many begins a chunk.
CHUNK_WORDS = 64
#: Chunks that a block holds at most; a task holds the words of one block at a time.
CHUNKS_PER_BLOCK = 4000

_BREAK = np.zeros(256, dtype=bool)  # ends a phrase
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAK.copy()
_SEPARATORS[[0x09, 0x20]] = True

_WORD = RangeHasher(51)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of all texts, ``own`` being the words up to the next one."""
    for batch in batches:
        for words in words_of(batch["text"], _SEPARATORS):
            begins = words.hashes(_WORD, lower=True) % np.uint64(CHUNK_WORDS) == 0
            begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
            first = np.flatnonzero(begins)
            after = np.append(first[1:], len(begins))
            last = np.minimum(after + LONGEST - 2, words.bounds[words.row[first] + 1] - 1)
            data = ASCII_LOWER[words.data].tobytes()
            texts = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)]
            lang = batch["lang"].take(pa.array(words.first_row + words.row[first]))
            yield pa.record_batch({"lang": lang, "chunk": pa.array(texts, pa.binary()).cast(pa.string()), "own": pa.array(after - first)})


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of chunks, each as one row."""
    parts = (batch.slice(first, CHUNKS_PER_BLOCK) for batch in batches for first in range(0, batch.num_rows, CHUNKS_PER_BLOCK))
    for count, part in enumerate(parts):
        rows = pa.StructArray.from_arrays(part.columns, names=part.schema.names)
        yield pa.record_batch({"block": pa.array([block_number(count)]), "chunks": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)})


class _Phrases:
    """The words of a block's chunks, and how often the parse uses each chunk."""

    def __init__(self, block: pa.RecordBatch) -> None:
        self.chunks = block["chunks"].flatten()
        self.words = next(words_of(self.chunks.field("chunk"), _SEPARATORS, size=1 << 40))
        self.hashes = self.words.hashes(_WORD)
        self.piece = np.cumsum(_BREAK[self.words.data])[self.words.starts]
        self.place = np.arange(len(self.words.row)) - self.words.bounds[self.words.row]
        self.own, self.n, self.lang_key = (self.chunks.field(name).to_numpy() for name in ("own", "n", "lang_key"))

    def starts(self, size: int) -> np.ndarray:
        """First words of the phrases of ``size`` words that count for their chunk and cross no break."""
        found = self.words.runs(size)
        inside = self.place[found] < self.own[self.words.row[found]]
        return found[inside & (self.piece[found] == self.piece[found + size - 1])]

    def keys(self, bits: np.uint64) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for size in range(1, LONGEST + 1):
            starts = self.starts(size)
            row = self.words.row[starts]
            keys = mix(_WORD.ranges(self.hashes, starts, starts + size) + self.lang_key[row].view(np.uint64))
            out.append((keys & bits, self.n[row]))
        return out


def _frequent(batches: Iterator[pa.RecordBatch], bits: np.uint64, least: int) -> Iterator[pa.RecordBatch]:
    """Counts within one block of the phrases that may be frequent in the corpus."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            phrases = _Phrases(block)
            strings, langs = phrases.words.strings(), phrases.chunks.field("lang").dictionary_encode()
            for size, (keys, n) in enumerate(phrases.keys(bits), 1):
                chosen = read_totals(block, size - 1)[np.unique(keys, return_inverse=True)[1]] >= least
                starts, n = phrases.starts(size)[chosen], n[chosen]
                texts = pc.binary_join_element_wise(*[strings.take(pa.array(starts + k)) for k in range(size)], " ").dictionary_encode()
                several = max(1, len(texts.dictionary))
                lang = langs.indices.to_numpy()[phrases.words.row[starts]].astype(np.int64)
                distinct, place = np.unique(lang * several + texts.indices.to_numpy(), return_inverse=True)
                yield pa.record_batch(
                    {
                        "lang": langs.dictionary.take(pa.array(distinct // several)),
                        "phrase": texts.dictionary.take(pa.array(distinct % several)),
                        "size": pa.array(np.full(len(distinct), size, dtype=np.int32)),
                        "n": pa.array(np.bincount(place, weights=n, minlength=len(distinct)).astype(np.int64)),
                    }
                )


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase with the cut that speaks least for it: ``l`` and ``r`` count the parts."""
    cuts = counts.where("size > 1").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select(
        "lang",
        "phrase",
        "size",
        F.col("n").alias("a"),
        "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(1000000 as decimal(38, 0)) * a * a) div (cast(l as decimal(38, 0)) * r)")
    known = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    least = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    return known.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "cut.*")


def _covered(scored: DataFrame) -> DataFrame:
    """The count of the most frequent longer phrase around each phrase that has one."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> "
        "transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    longer = scored.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    return longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def mine_phrases(df: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES, percent: int = PERCENT) -> DataFrame:
    """The ``most`` best phrases of two or three words in every language.

    ``df`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns
    are ignored and repeated rows count as often as they come.  Letters A to Z count
    as small; phrases don't reach across line ends or any of ``.,;:!?``.

    ``a`` counts the phrase and ``n`` all words of its language.  Cut into two parts,
    counted by ``l`` and ``r``, a phrase scores a * a / (l * r) in millionths; its
    lowest cut counts.  Phrases rarer than ``least`` don't, nor do those that a longer
    phrase, at least ``percent`` percent as frequent, holds.  Ties go to the more
    frequent phrase, then to the first in the order of UTF-8 bytes.
    """
    texts = df.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    parsed = texts.mapInArrow(_chunks, "lang string, chunk string, own long")
    dictionary = parsed.groupBy("lang", "chunk", "own").agg(F.count("*").alias("n")).withColumn("lang_key", F.xxhash64("lang"))
    chunk = "lang: string, chunk: string, own: bigint, n: bigint, lang_key: bigint"
    blocks = stored(dictionary.mapInArrow(_bundled, f"block long, chunks array<struct<{chunk}>>"), "chunks")
    each = blocks.select(F.explode("chunks").alias("x")).select("x.lang", (F.col("x.own") * F.col("x.n")).alias("n"), "x.own")
    sizes = stored(each.groupBy("lang").agg(F.sum("n").alias("n"), F.sum("own").alias("own")), "words")

    room = LONGEST * (sizes.agg(F.sum("own")).first()[0] or 0)
    bits = telling_bits(room)
    known = with_totals(blocks, key_totals(blocks, lambda block: _Phrases(block).keys(bits), room))
    found = known.mapInArrow(lambda own: _frequent(own, bits, least), "lang string, phrase string, size int, n long")
    counts = stored(found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")

    scored = stored(_scored(counts), "scored")
    free = scored.join(_covered(scored), ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {percent} * a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.join(sizes.select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
