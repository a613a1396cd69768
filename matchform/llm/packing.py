"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are first cut into full windows.  What is left
is packed best-fit decreasing: the longest pieces first, each into the fullest
open sequence that still has room.  Pieces of one length are interchangeable,
so the plan is made from the number of pieces of each length: it takes as many
steps for a billion documents as for a thousand, and is exactly what placing the
pieces one by one would give.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.llm.bpe import SPLIT_PATTERN, text_slices
from matchform.llm.tables import numbered, stored

SEQUENCE_TOKENS = 1024
#: Stands after every document.
END_ID = 0


class Placement(NamedTuple):
    """Pieces ``first_piece`` and on of one length go to as many sequences from ``first_sequence`` on."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    offset: int


class OpenSequences:
    """Segment tree over remaining capacity; a leaf lists runs of sequences with that much room."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.width)]

    def _mark(self, room: int) -> None:
        node = self.width + room
        self.any_open[node] = bool(self.runs[room])
        while node > 1:
            node >>= 1
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of any open sequence that holds ``length`` more tokens."""
        node = self.width + length
        while not self.any_open[node]:
            while node & 1:  # a right child: nothing larger below the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.width


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length."""
    tree, plan, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, available = capacity, sequences, left
            else:
                first, available = tree.take(room)
            each = min(room // length, left)  # a sequence stays the tightest while it has room
            used = min(available, left // each)
            plan += [Placement(length, placed + k * used, used, first, capacity - room + k * length) for k in range(each)]
            placed, left = placed + each * used, left - each * used
            tree.add(room - each * length, first, used)
            if first == sequences:
                sequences += used
            else:
                tree.add(room, first + used, available - used)
    return plan


@lru_cache(maxsize=2)
def _encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_pieces(df: DataFrame, path: str, key: str, text: str, capacity: int, keep_ids: bool) -> DataFrame:
    """Encode every text, end it with ``END_ID`` and cut it into pieces of at most ``capacity`` ids."""
    fields = [
        df.schema[key],
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
    ]
    schema = T.StructType(fields + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * keep_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
                for row, value in enumerate(texts, first):
                    own = np.array([*encoder.encode_ordinary(value), END_ID], dtype="<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(own))
                        if keep_ids:
                            ids.append(piece)
                columns = [batch.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
                if keep_ids:
                    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def pack_documents(
    df: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = False,
) -> DataFrame:
    """Place the tokens of every document in sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``key``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, with the ``ids`` if asked for.  A null or empty
    text is a piece of the end id alone.  Repeated rows and null keys are
    documents of their own.  An empty table gives an empty table.
    """
    cut = cut_pieces(df, path, key, text, capacity, keep_ids)
    pieces = stored(cut.withColumn("_cut", F.monotonically_increasing_id()), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = df.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity), "_length long, _first long, _pieces long, _sequence long, offset long"
    )
    ranked = numbered(pieces.drop("ids"), ["length"], ["_cut"], "_piece")
    own = (F.col("length") == F.col("_length")) & (F.col("_piece") >= F.col("_first"))
    own &= F.col("_piece") < F.col("_first") + F.col("_pieces")
    placed = ranked.join(F.broadcast(plan), own)  # at most a few placements for each possible length
    places = placed.withColumn("sequence_id", F.col("_sequence") + F.col("_piece") - F.col("_first"))
    if keep_ids:
        places = places.join(pieces.select("_cut", "ids"), "_cut")
    return places.select(key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)
