"""Count-min sketches over all keys of a table, built per partition and merged.

Each task notes which cells its keys fall into, per sketch row, and hands on the
sorted cells as gaps of about a byte each.  Merging adds them up segment by
segment.  The result says for every cell whether two or more keys fell into it:
a key whose cells all say so may be repeated, any other key occurs once.  Larger
counts can be asked for in the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.words import mix

ROWS = 2
#: Cells of one segment, as a power of two.
SEGMENT_BITS = 18
#: Largest width of a row: its merged bits take 32 MB on every worker.
MOST_BITS = 28
#: Keys that a task gathers before it hands on their cells.
GATHERED = 2_000_000


def width_bits(keys: int) -> int:
    """Two cells per key or more, up to the largest width.

    Past it the sketch lets more single keys through, which costs time in the
    exact pass and changes no result.
    """
    return min(MOST_BITS, max(SEGMENT_BITS, (2 * keys).bit_length()))


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.int64)


def pack_gaps(places: np.ndarray) -> bytes:
    """Sorted places as bytes; a gap of 255 or more takes further bytes of 255."""
    gaps = np.diff(places, prepend=0)
    out = np.full(len(gaps) + int((gaps // 255).sum()), 255, dtype=np.uint8)
    out[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return out.tobytes()


def unpack_gaps(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _partition_sketch(keys: np.ndarray, bits: int, most: int) -> pa.RecordBatch:
    segments, gaps = [], []
    for row in range(ROWS):
        own = np.sort(cells(keys, row, bits))
        further = np.zeros(len(own), dtype=bool)
        further[most:] = own[most:] == own[:-most]
        own = own[~further]  # this many of a kind say all there is to say
        edges = np.searchsorted(own, np.arange(0, (1 << bits) + 1, 1 << SEGMENT_BITS))
        for segment in np.flatnonzero(np.diff(edges)):
            part = own[edges[segment] : edges[segment + 1]] - (segment << SEGMENT_BITS)
            segments.append((row << (bits - SEGMENT_BITS)) + int(segment))
            gaps.append(pack_gaps(part))
    return pa.record_batch({"segment": pa.array(segments, pa.int32()), "gaps": pa.array(gaps, pa.binary())})


def _merge(batches: Iterator[pa.RecordBatch], levels: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << SEGMENT_BITS, dtype=np.uint8))
    for batch in batches:
        for segment, gaps in zip(batch["segment"].to_pylist(), batch["gaps"], strict=True):
            places = unpack_gaps(gaps.as_buffer())
            first = np.flatnonzero(np.diff(places, prepend=-1))
            own, held = places[first], counts[segment]
            held[own] = np.minimum(held[own] + np.diff(first, append=len(places)), max(levels))
    for segment, held in counts.items():
        for level in levels:
            packed = np.packbits(held >= level, bitorder="little").tobytes()
            yield pa.record_batch(
                {"level": pa.array([level], pa.int32()), "segment": pa.array([segment], pa.int32()), "bits": pa.array([packed], pa.binary())}
            )


class RepeatedKeys:
    """The merged sketch; at most ``ROWS`` times 32 MB."""

    def __init__(self, bits: int, segments: dict[int, bytes]) -> None:
        self.bits = bits
        self.marks = np.zeros((ROWS, 1 << (bits - 3)), dtype=np.uint8)
        size = 1 << (SEGMENT_BITS - 3)
        for segment, packed in segments.items():
            self.marks.reshape(-1)[segment * size : (segment + 1) * size] = np.frombuffer(packed, dtype=np.uint8)

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        chosen = np.ones(len(keys), dtype=bool)
        for row in range(ROWS):
            place = cells(keys, row, self.bits)
            chosen &= (self.marks[row][place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return chosen


def sketch_levels(
    df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, levels: tuple[int, ...]
) -> list[RepeatedKeys]:
    """Sketch the 64-bit keys that ``keys_of`` finds in the batches of a table.

    For each of ``levels``, a count from 2 to 255, tells which keys may occur so often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                n += len(keys)
                if n >= GATHERED:
                    yield _partition_sketch(np.concatenate(held), bits, max(levels))
                    held, n = [], 0
        if n:
            yield _partition_sketch(np.concatenate(held), bits, max(levels))

    parts = df.mapInArrow(run, "segment int, gaps binary")
    tasks = max(8, ROWS << (bits - SEGMENT_BITS) >> 3)
    merged = parts.repartition(tasks, "segment").mapInArrow(lambda own: _merge(own, levels), "level int, segment int, bits binary")
    found = {level: {} for level in levels}
    for row in merged.toLocalIterator(prefetchPartitions=True):
        found[row["level"]][row["segment"]] = row["bits"]
    return [RepeatedKeys(bits, found[level]) for level in levels]


def sketch_repeated(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> RepeatedKeys:
    """Which keys may occur twice or more."""
    return sketch_levels(df, keys_of, bits, (2,))[0]
