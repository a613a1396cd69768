"""Byte-level BPE encoding and decoding of text columns.

The merge loop follows a segment tree over the byte positions of a piece.
Every leaf holds the rank of the pair that starts there, every inner node the
leftmost minimum below it, so the root names the next merge; a merge changes
three leaves and their O(log n) ancestors.  Short pieces of one size class go
through the tree together, one row of a matrix each.

Texts repeat most of their words, so each Python worker keeps the ids of the
stretches it has met, up to ``CACHED_STRETCHES`` of them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker forgets what it has encoded after so many different stretches, or so many characters in them.
CACHED_STRETCHES = 300_000
CACHED_CHARACTERS = 1 << 24
#: Ids that are decoded at a time.
DECODED_IDS = 1 << 18
#: Matrix cells that one pass of the merge loop works on.
CELLS = 1 << 19
#: Longer pieces go through a tree of their own.
BATCHED_BYTES = 256

_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
#: No piece of the split pattern reaches across the start of such a stretch.
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_NEVER = np.iinfo(np.int64).max


class _Codes(dict):
    """Numbers stretches of text in the order in which they are first met."""

    def __init__(self) -> None:
        self.new: list[str] = []
        self.characters = 0

    def __missing__(self, stretch: str) -> int:
        code = self[stretch] = len(self)
        self.characters += len(stretch)
        self.new.append(stretch)
        return code


class ByteBpe:
    """Encoder and decoder for one file of ``base64(token) rank`` lines.

    A token's id is its rank.  Every single byte must be a token.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.n_ids = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(self.n_ids)]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(0, dtype=np.int32)
        self.lengths = np.zeros(0, dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def _merge_batch(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Ids of pieces of at most ``width`` bytes; -1 marks merged positions.

        Column ``width`` is a stand-in for the neighbours that the ends lack.
        """
        n, bits = len(starts), width.bit_length() - 1
        place = np.arange(width)
        live = place < lengths[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width][live] = self.byte_ids[data[(starts[:, None] + place)[live]]]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), lengths - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width

        def keyed(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
            """Leaf values: rank, then position, so that the minimum is the leftmost."""
            a, b = ids[rows, left], ids[rows, after[rows, left] % (width + 1)]
            ranks = self._ranks(a, b)
            return np.where((a < 0) | (b < 0) | (ranks == _NEVER), _NEVER, ranks << bits | left)

        tree = np.full((n, 2 * width), _NEVER, dtype=np.int64)
        rows, left = np.nonzero(live)
        tree[rows, width + left] = keyed(rows, left)
        size = width
        while size > 1:
            tree[:, size // 2 : size] = tree[:, size : 2 * size].reshape(n, size // 2, 2).min(axis=2)
            size //= 2
        rows = np.flatnonzero(tree[:, 1] < _NEVER)
        while len(rows):
            top = tree[rows, 1]
            left = top & (width - 1)
            gone = after[rows, left]
            follows, leads = after[rows, gone], before[rows, left]
            ids[rows, left], ids[rows, gone] = top >> bits, -1
            after[rows, left] = follows
            before[rows, follows] = left
            leaves = np.stack([gone, left, np.where(leads == width, left, leads)])
            tree[rows, width + gone] = _NEVER
            for leaf in leaves[1:]:
                tree[rows, width + leaf] = keyed(rows, leaf)
            nodes = (leaves + width) >> 1
            for _ in range(bits):
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
                nodes = nodes >> 1
            rows = rows[tree[rows, 1] < _NEVER]
        return ids[:, :width]

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """The same tree for a single long piece, without the cost of matrix calls per merge."""
        n = len(piece)
        bits = max(1, (n - 1).bit_length())
        width, ids = 1 << bits, self.byte_ids[piece].tolist()
        pairs, never = self._pair_dict(), int(_NEVER)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def leaf(left: int) -> int:
            rank = pairs.get(ids[left] << 32 | ids[after[left]]) if after[left] < n else None
            return never if rank is None else rank << bits | left

        tree = [never] * width + [leaf(i) for i in range(n)] + [never] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < never:
            left, rank = tree[1] & (width - 1), tree[1] >> bits
            gone = after[left]
            ids[left], ids[gone], after[left] = rank, -1, after[gone]
            if after[gone] < n:
                before[after[gone]] = left
            for changed in (gone, left, before[left]):
                if changed >= 0:
                    tree[width + changed] = never if changed == gone else leaf(changed)
                    node = (width + changed) >> 1
                    while node:
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
                        node >>= 1
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    @lru_cache(maxsize=1)
    def _pair_dict(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each."""
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(pieces), dtype=np.int64)
        spread = np.full(len(data), -1, dtype=np.int32)  # an id stands where its bytes begin
        for i in np.flatnonzero(lengths > BATCHED_BYTES).tolist():
            ids = self._merge_long(data[starts[i] : starts[i] + lengths[i]])
            counts[i] = len(ids)
            spread[starts[i] : starts[i] + len(ids)] = ids
        width = 2
        while width <= BATCHED_BYTES:
            chosen = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            for at in range(0, len(chosen), max(1, CELLS // width)):
                some = chosen[at : at + max(1, CELLS // width)]
                ids = self._merge_batch(data, starts[some], lengths[some], width)
                row, place = np.nonzero(ids >= 0)
                spread[starts[some][row] + place] = ids[row, place]
                counts[some] = np.bincount(row, minlength=len(some))
            width *= 2
        return spread[spread >= 0], counts

    def _learn(self) -> None:
        """Encode the stretches met since the last call."""
        if not self.codes.new:
            return
        found = [self.pattern.findall(s) for s in self.codes.new]
        ids, counts = self.encode_pieces([piece.encode() for pieces in found for piece in pieces])
        ends = np.cumsum([len(pieces) for pieces in found])
        totals = np.concatenate([[0], np.cumsum(counts)])[ends]
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, np.diff(totals, prepend=0)])
        self.codes.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if len(self.codes) > CACHED_STRETCHES or self.codes.characters > CACHED_CHARACTERS:
            self._forget()
        number = self.codes.__getitem__
        codes = [np.fromiter(map(number, _STRETCH.findall(t)), dtype=np.int32) for t in texts]
        self._learn()
        flat = np.concatenate(codes) if codes else np.zeros(0, dtype=np.int32)
        ends = np.cumsum([len(c) for c in codes], dtype=np.int64)
        lengths = self.lengths[flat]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        starts = (np.cumsum(self.lengths) - self.lengths)[flat]
        return _gather(self.ids, starts, lengths), np.diff(totals[ends], prepend=0)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids one after another, and the number of bytes of each id."""
        lengths = self.token_lengths[ids]
        return _gather(self.token_bytes, self.token_starts[ids], lengths), lengths


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of every pair, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


@lru_cache(maxsize=2)
def load_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    return ByteBpe(path, pattern)


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First row and the one after the last, ``most`` of all sizes at a time or a single row."""
    ends = np.cumsum(sizes.astype(np.int64) + 64)
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield first, last
        first = last


def text_slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, list[str]]]:
    """Rows of a text column, about ``size`` bytes at a time; null counts as empty."""
    for first, last in slices(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), size):
        yield first, [t or "" for t in texts.slice(first, last - first).to_pylist()]


def _with_column(batch: pa.RecordBatch, first: int, name: str, values: pa.Array) -> pa.RecordBatch:
    part = batch.slice(first, len(values))
    return pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, name])


def encode_texts(df: DataFrame, path: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column.

    A null text counts as empty and has no ids.  All other columns, repeated
    rows included, pass through unchanged; ``to`` must be a new name.
    """
    if to in df.columns:
        raise ValueError(f"column {to} exists")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in batches:
            for first, texts in text_slices(batch.column(batch.schema.get_field_index(text))):
                ids, counts = bpe.encode(texts)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield _with_column(batch, first, to, pa.ListArray.from_arrays(offsets, pa.array(ids)))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; a null array gives no bytes."""
    if to in df.columns:
        raise ValueError(f"column {to} exists")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
            for first, last in slices(sizes, DECODED_IDS):
                found = column.slice(first, last - first).flatten().to_numpy(zero_copy_only=False)
                parts = [bpe.decode(found[i : i + DECODED_IDS]) for i in range(0, len(found), DECODED_IDS)]
                lengths = np.concatenate([[0], *[own for _, own in parts]])
                ends = np.concatenate([[0], np.cumsum(sizes[first:last], dtype=np.int64)])
                buffers = [None, pa.py_buffer(np.cumsum(lengths)[ends].astype(np.int32)), pa.py_buffer(b"".join(data for data, _ in parts))]
                yield _with_column(batch, first, to, pa.Array.from_buffers(pa.binary(), last - first, buffers))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(to, T.BinaryType())]))
