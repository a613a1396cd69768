"""Even shards by a minimax contiguous partition.

Documents with equal texts form an atomic group.  Groups lie in the order of
their text's hash, and the order is cut into shards whose largest is as small as
cuts between groups allow: a binary search over the shard capacity, each checked
by filling shards greedily.

The search never needs the list of all groups.  It works on sums over ranges of
the order, and splits a range further only where a cut falls inside it, until all
cuts fall between groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.tables import numbered, stored

KEY_BITS = 63
#: Each refinement splits a range into 2**SPLIT_BITS parts.
SPLIT_BITS = 12


@dataclass(frozen=True)
class Range:
    """Groups whose key starts with the same bits: keys ``low`` to ``low + 2**bits - 1``."""

    low: int
    bits: int
    size: int
    atomic: bool


def greedy_cuts(ranges: list[Range], ends: np.ndarray, capacity: int, shards: int) -> list[tuple[int, bool]] | None:
    """Fill shards up to ``capacity``; a range that isn't atomic may be cut anywhere.

    Returns, per cut, the range it falls into and whether it is inside it, or
    None where the groups need more shards.
    """
    cuts, start = [], 0
    while start + capacity < ends[-1]:
        at = int(np.searchsorted(ends, start + capacity, side="right"))
        begin = int(ends[at]) - ranges[at].size
        inside = not ranges[at].atomic and begin < start + capacity
        stop = start + capacity if inside else begin
        if stop <= start or len(cuts) == shards - 1:
            return None
        cuts.append((at, inside))
        start = stop
    return cuts


def smallest_capacity(ranges: list[Range], shards: int) -> tuple[int, list[tuple[int, bool]]]:
    ends = np.cumsum([r.size for r in ranges])
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ranges, ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low, greedy_cuts(ranges, ends, low, shards)


def _parts(groups: DataFrame, split: list[Range]) -> list[Range]:
    """The non-empty parts of some ranges, in one pass over the groups."""
    key = F.col("_key")

    def part(r: Range) -> Column:
        bits = max(0, r.bits - SPLIT_BITS)
        own = key.between(r.low, r.low + 2**r.bits - 1)
        return F.when(own, F.struct(F.shiftleft(F.shiftright(key, bits), bits).alias("low"), F.lit(bits).alias("bits")))

    found = groups.groupBy(F.coalesce(*map(part, split)).alias("part")).agg(
        F.sum("_size").alias("size"), (F.min("_key") == F.max("_key")).alias("atomic")
    )
    rows = found.where("part is not null").select("part.*", "size", "atomic").collect()
    return [Range(**row.asDict()) for row in rows]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First keys of the second and later shards; ``groups`` has ``_key`` and ``_size``."""
    ranges = _parts(groups, [Range(0, KEY_BITS, 0, False)])
    while ranges:
        ranges.sort(key=lambda r: r.low)
        _, cuts = smallest_capacity(ranges, shards)
        split = {ranges[at] for at, inside in cuts if inside}
        if not split:
            return [ranges[at].low for at, _ in cuts]
        ranges = [r for r in ranges if r not in split] + _parts(groups, list(split))
    return []


def assign_shards(df: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Put every row in a shard, with about as many bytes in each.

    Keeps all columns but ``text`` and adds ``size`` (UTF-8 bytes and 1 for the
    row's end), ``text_crc32``, ``shard`` and ``slot``, a number without gaps
    in the shard, in place of columns of these names.  Null texts count as empty.  Equal texts share a shard, so a
    text that fills more than a shard's part makes that shard larger.  With
    fewer groups than shards, some shards stay empty.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in df.columns if c not in (text, "size", "text_crc32", "shard", "slot")]
    rows = stored(
        df.select(
            *kept,
            (F.octet_length(value) + 1).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(value), 1).alias("_key"),
        ),
        "sizes",
    )
    starts = shard_starts(rows.select("_key", F.col("size").alias("_size")), shards)
    shard = reduce(lambda n, low: n + (F.col("_key") >= low).cast("int"), starts, F.lit(0))
    order = [name for name, kind in rows.dtypes if "map<" not in kind]
    return numbered(rows.withColumn("shard", shard), ["shard"], order, "slot").drop("_key")
