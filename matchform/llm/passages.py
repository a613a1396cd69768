"""Removal of passages that stand in more than one place.

A window is a run of ``WINDOW_WORDS`` words.  A first pass sketches all windows
(see :mod:`matchform.llm.sketch`); a second pass groups by their full hashes only
the windows that the sketch takes for repeated, and every word inside a window
that does repeat goes.  The sketch never underestimates, so none is lost.

Windows travel by their rarest-hashed short run of words.  Neighbouring windows
mostly share it, equal windows always do, so a document's repeats come back as
whole stretches.  A task first groups the windows of its own texts and sends one
of each kind, which keeps a passage that a third of all documents share small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.llm.sketch import RepeatedKeys, sketch_repeated, width_bits
from matchform.llm.words import RangeHasher, Words, words_of

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Windows that a task gathers before it sends them on.
GATHERED = 1_000_000
#: Windows that one task of the exact pass holds, on average.
PER_TASK = 2_000_000

_WORD, _FIRST, _SECOND = RangeHasher(11), RangeHasher(12), RangeHasher(13)
_PLACE = np.uint64((1 << 24) - 1)


def window_keys(words: Words, length: int, hasher: RangeHasher = _FIRST) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows."""
    starts = words.runs(length)
    return starts, hasher.ranges(words.hashes(_WORD), starts, starts + length)


def anchors(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window, the smallest hash of any run of ``ANCHOR_WORDS`` words inside it."""
    size = min(ANCHOR_WORDS, length)
    at = np.arange(len(words.row) - size + 1)
    least = _SECOND.ranges(words.hashes(_WORD), at, at + size)
    span, covered = length - size + 1, 1
    while 2 * covered <= span:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    return np.minimum(least[starts], least[starts + span - covered])


def _exchange_rows(held: list[dict[str, np.ndarray]], tasks: int) -> Iterator[pa.RecordBatch]:
    """Group the windows that a task has gathered, and pack them by the task that settles them.

    Windows found twice here are settled at once; a single one goes on for them, with no document (-1).
    """
    own = {k: np.concatenate([h[k] for h in held]) for k in held[0]}
    order = np.lexsort((own["second"], own["first"]))
    first, second = own["first"][order], own["second"][order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    group = np.cumsum(new) - 1
    several = np.bincount(group)[group] > 1
    settled = np.zeros(len(order), dtype=bool)
    settled[order[several]] = True
    sent = ~settled
    sent[order[several & new]] = True
    yield from _packed(own, np.flatnonzero(settled), np.full(int(settled.sum()), -1), settled=True)
    chosen = np.flatnonzero(sent)
    target = (own["anchor"][chosen] % np.uint64(tasks)).astype(np.int64)
    own["row"] = np.where(settled, -1, own["row"])
    by_target = np.argsort(target, kind="stable")
    yield from _packed(own, chosen[by_target], target[by_target], settled=False)


def _packed(own: dict[str, np.ndarray], chosen: np.ndarray, target: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    if not len(chosen):
        return
    edges = np.concatenate([[0], np.flatnonzero(np.diff(target)) + 1, [len(target)]])
    columns: dict[str, list] = {name: [] for name in ("target", "first", "second", "docs", "steps")}
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        part = chosen[a:b]
        columns["target"].append(int(target[a]))
        columns["first"].append(b"" if settled else own["first"][part].tobytes())
        columns["second"].append(b"" if settled else own["second"][part].tobytes())
        columns["docs"].append(np.where(own["row"][part] < 0, 0, own["doc"][part]).tobytes())
        columns["steps"].append(np.diff(np.where(own["row"][part] < 0, -1, own["start"][part]), prepend=0).astype(np.int32).tobytes())
    kinds = [pa.int32()] + [pa.binary()] * 4
    yield pa.record_batch([pa.array(v, k) for v, k in zip(columns.values(), kinds, strict=True)], names=list(columns))


def _stretches(docs: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Windows in text order as stretches of words: document, first word, word after the last."""
    if len(docs):
        apart = np.flatnonzero((docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
        begins, ends = np.concatenate([[0], apart]), np.concatenate([apart, [len(docs)]]) - 1
    else:
        begins = ends = np.zeros(0, dtype=np.int64)
    return pa.record_batch(
        {"doc": pa.array(docs[begins], pa.int64()), "start": pa.array(starts[begins], pa.int64()), "stop": pa.array(starts[ends] + length, pa.int64())}
    )


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Group windows exactly and return the stretches that repeat."""
    held: dict[str, list[np.ndarray]] = {name: [] for name in ("first", "second", "doc", "start")}
    for batch in batches:
        for row in range(batch.num_rows):
            docs = np.frombuffer(batch["docs"][row].as_buffer(), dtype=np.int64)
            starts = np.cumsum(np.frombuffer(batch["steps"][row].as_buffer(), dtype=np.int32), dtype=np.int64)
            if batch["target"][row].as_py() < 0:
                yield _stretches(docs, starts, length)
                continue
            held["first"].append(np.frombuffer(batch["first"][row].as_buffer(), dtype=np.uint64))
            held["second"].append(np.frombuffer(batch["second"][row].as_buffer(), dtype=np.uint32))
            held["doc"].append(docs)
            held["start"].append(starts)
    if held["first"]:
        first, second, doc, start = (np.concatenate(held.pop(name)) for name in list(held))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        repeated &= start >= 0
        yield _stretches(doc[repeated], start[repeated], length)


def repeated_stretches(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of words that repeated windows cover; ``docs`` has ``doc`` (a number) and ``text``.

    Returns ``doc``, ``start`` and ``stop`` (word numbers); stretches may overlap.
    """
    texts_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    windows = texts_bytes // 4
    tasks = max(16, windows // PER_TASK)

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in words_of(batch["text"]):
            yield window_keys(words, length)[1]

    sketch = docs.sparkSession.sparkContext.broadcast(sketch_repeated(docs.select("text"), keys_of, width_bits(windows)))

    def candidates(words: Words, docs: np.ndarray, seen: RepeatedKeys) -> dict[str, np.ndarray] | None:
        starts, first = window_keys(words, length)
        chosen = seen.may_repeat(first)
        if not chosen.any():
            return None
        some = starts[chosen]
        row = words.row[some]
        second = _SECOND.ranges(words.hashes(_WORD), some, some + length) >> np.uint64(32)
        return {
            "first": first[chosen],
            "second": second.astype(np.uint32),
            "anchor": anchors(words, some, length),
            "row": row,
            "doc": docs[words.first_row + row],
            "start": some - words.bounds[row],
        }

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            numbers = batch["doc"].to_numpy()
            for words in words_of(batch["text"]):
                if found := candidates(words, numbers, sketch.value):
                    held.append(found)
                    n += len(found["doc"])
                if n >= GATHERED:
                    yield from _exchange_rows(held, tasks)
                    held, n = [], 0
        if held:
            yield from _exchange_rows(held, tasks)

    sent = docs.select("doc", "text").mapInArrow(send, "target int, first binary, second binary, docs binary, steps binary")
    spread = F.when(F.col("target") < 0, F.hash("docs")).otherwise(F.col("target"))
    return sent.repartition(tasks, spread).mapInArrow(lambda batches: _settle(batches, length), "doc long, start long, stop long")


def _cut(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Replace each text by its kept words, and add the counts."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        for words in words_of(batch.column(at)):
            rows = batch.slice(words.first_row, words.n_rows)
            spans = rows["_stretches"]
            found = spans.flatten()
            owner = np.repeat(np.arange(words.n_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            depth = np.zeros(len(words.row) + 1, dtype=np.int64)
            np.add.at(depth, words.bounds[owner] + found.field("start").to_numpy(zero_copy_only=False), 1)
            np.add.at(depth, words.bounds[owner] + found.field("stop").to_numpy(zero_copy_only=False), -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed = np.bincount(words.row[gone], minlength=words.n_rows)
            texts = []
            data = words.data.tobytes()
            for row, value in enumerate(rows.column(at).to_pylist()):
                if removed[row]:
                    first, last = words.bounds[row], words.bounds[row + 1]
                    kept = first + np.flatnonzero(~gone[first:last])
                    value = b" ".join([data[a:b] for a, b in zip(words.starts[kept], words.ends[kept], strict=True)]).decode()
                texts.append(value)
            columns = [c for c, name in zip(rows.columns, rows.schema.names, strict=True) if name != "_stretches"]
            columns[at] = pa.array(texts, pa.string())
            names = [n for n in rows.schema.names if n != "_stretches"]
            counts = [pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=[*names, "n_words", "n_removed"])


def remove_repeated_passages(df: DataFrame, text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """Take every word out of ``text`` that lies in a window found anywhere else as well.

    Windows are judged on the texts as they come in, so all copies of a passage
    go, the first included, and copies inside one document count.  A text that
    loses words is left with its other words, joined by single spaces; any
    other text stays as it is.  Adds ``n_words`` and ``n_removed`` in place of
    columns of these names.  Null texts have no words and stay null.  Repeated
    rows are copies of each other.
    """
    kept = df.drop("n_words", "n_removed", "_doc", "_stretches")
    named = kept.withColumn("_doc", F.xxhash64(text, F.length(text)))
    own = repeated_stretches(named.select(F.col("_doc").alias("doc"), F.col(text).cast("string").alias("text")), length)
    by_doc = own.distinct().groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "stop")).alias("_stretches"))
    joined = named.join(by_doc, "_doc", "left").drop("_doc").select(*kept.columns, "_stretches")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(lambda batches: _cut(batches, text), schema)
