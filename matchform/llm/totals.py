"""Totals of 64-bit keys over a whole table, given back to every block of rows that holds them.

A block sums its own keys and sends each once, ordered and packed, to the task
that adds up that range of keys.  The totals return in the same order, so keys
travel once and no task needs a table of all of them.  A key that stands
everywhere comes once a block and not once an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.tables import stored

#: Keys that one task adds up, on average.
PER_TASK = 2_000_000
#: Blocks that one task works on after the totals are back, on average; all those of a task are handed over together.
BLOCKS_PER_TASK = 1
#: Bits of a hash beyond those that number all keys: one key in 2**SPARE_BITS shares its bits with another.
SPARE_BITS = 14
#: Block number of the rows that sum up a range of keys.
SUMMARY = -1

#: Finds the keys of a block (a batch of one row) and their weights, one pair of arrays for each kind of key.
KeysOf = Callable[[pa.RecordBatch], list[tuple[np.ndarray, np.ndarray]]]


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, all lowest bytes first and so on: what small numbers leave empty compresses well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpack(data: pa.Buffer | bytes) -> np.ndarray:
    raw = np.frombuffer(data, dtype=np.uint8)
    planes = raw[1:].reshape(raw[0], -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, : raw[0]] = planes.T
    return out.view("<u8").ravel()


def telling_bits(keys: int) -> np.uint64:
    """A mask for the hashes of about ``keys`` keys: bits that aren't needed are cleared, and so take no room."""
    return ~np.uint64((1 << max(0, 64 - SPARE_BITS - keys.bit_length())) - 1)


def block_number(count: int) -> int:
    """A number for the block that a task makes after ``count`` others."""
    return (TaskContext.get().partitionId() << 32) + count


def _send(batches: Iterator[pa.RecordBatch], keys_of: KeysOf, bits: int) -> Iterator[pa.RecordBatch]:
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            columns: dict[str, list] = {name: [] for name in ("part", "kind", "block", "keys", "weights")}
            for kind, (keys, weights) in enumerate(keys_of(block)):
                distinct, place = np.unique(keys, return_inverse=True)
                sums = np.bincount(place, weights=weights, minlength=len(distinct)).astype(np.int64)
                edges = np.append(np.searchsorted(distinct, starts), len(distinct))
                for part in np.flatnonzero(np.diff(edges)).tolist():
                    own = slice(edges[part], edges[part + 1])
                    columns["part"].append(part)
                    columns["kind"].append(kind)
                    columns["block"].append(block["block"][0].as_py())
                    columns["keys"].append(pack(np.diff(distinct[own] - starts[part], prepend=np.uint64(0))))
                    columns["weights"].append(pack(sums[own]))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(v, k) for v, k in zip(columns.values(), kinds, strict=True)], names=list(columns))


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            held[row["part"], row["kind"]].append((row["block"], row["keys"], row["weights"]))
    for (part, kind), rows in held.items():
        keys = [np.cumsum(unpack(k)) for _, k, _ in rows]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, weights=np.concatenate([unpack(w) for _, _, w in rows])).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        back = [pack(totals[place[end - len(k) : end]]) for k, end in zip(keys, ends, strict=True)]
        blocks = [block for block, _, _ in rows] + [SUMMARY]
        back.append(pack(np.array([np.count_nonzero(totals), totals.sum()])))
        yield pa.record_batch(
            {
                "block": pa.array(blocks, pa.int64()),
                "kind": pa.array([kind] * len(blocks), pa.int32()),
                "part": pa.array([part] * len(blocks), pa.int32()),
                "totals": pa.array(back, pa.binary()),
            }
        )


def key_totals(blocks: DataFrame, keys_of: KeysOf, keys: int) -> DataFrame:
    """Totals of all keys for :func:`with_totals` and :func:`summary`; ``keys`` is about how many there are."""
    bits = max(4, (keys // PER_TASK).bit_length())
    sent = blocks.mapInArrow(lambda own: _send(own, keys_of, bits), "part int, kind int, block long, keys binary, weights binary")
    return stored(sent.repartition(1 << bits, "part").mapInArrow(_add, "block long, kind int, part int, totals binary"), "totals")


def summary(totals: DataFrame, kind: int = 0) -> tuple[int, int]:
    """How many different keys of a kind have a weight, and the sum of all weights."""
    parts = totals.where((F.col("block") == SUMMARY) & (F.col("kind") == kind)).select("totals")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([unpack(t.as_buffer()) for t in batch["totals"]], dtype=np.int64).reshape(-1, 2).sum(axis=0)
            yield pa.record_batch({"distinct": own[:1], "total": own[1:]})

    row = parts.mapInArrow(add, "distinct long, total long").agg(F.sum("distinct"), F.sum("total")).first()
    return row[0] or 0, row[1] or 0


def with_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Every block with the totals of its keys as ``totals``, which :func:`read_totals` reads."""
    tasks = 1 + blocks.count() // BLOCKS_PER_TASK
    own = totals.where(F.col("block") != SUMMARY).repartition(tasks, "block")
    own = own.groupBy("block").agg(F.collect_list(F.struct("kind", "part", "totals")).alias("totals"))
    return blocks.repartition(tasks, "block").join(own, "block", "left")


def read_totals(block: pa.RecordBatch, kind: int) -> np.ndarray:
    """Totals of a block's distinct keys of one kind, by rising key."""
    parts = sorted((t["part"], t["totals"]) for t in block["totals"][0].as_py() or [] if t["kind"] == kind)
    return np.concatenate([np.zeros(0, dtype=np.uint64), *[unpack(t) for _, t in parts]]).astype(np.int64)
