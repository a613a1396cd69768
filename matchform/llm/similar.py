"""Groups of texts linked by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form a class and are compared once.  Candidates
come from prefixes.  All sets are put in one order, rare shingles first: two sets
that are similar enough then share at least m of their first ``n - needed + m``
shingles, for any m.  Each class lengthens its prefix, and asks for as many more
shared shingles, where that lowers the number of candidates that the frequencies
of its shingles promise.  A merged sketch of all shingles gives the order.  What it
overestimates costs time, never a link: every set sees the same order.

Members of one large group would still pair up with each other.  So every class is
first compared with one class for each shingle of its prefix, the one with the
fewest shingles of its own.  Later only pairs across the groups found are looked at.
Candidates whose marks differ too much go before they are gathered: each shingle
flips one of ``MARKS`` bits of its set, so two sets differ in at least as many
shingles as their marks differ in bits.  Every link is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.components import component_roots
from matchform.llm.sketch import sketch_levels, sketch_repeated, width_bits
from matchform.llm.tables import stored
from matchform.llm.words import RangeHasher, Words, mix, words_of

SHINGLE_WORDS = 5
PERCENT = 80
#: Most prefix shingles that a pair can be asked to share.
MOST_MATCHES = 4
#: Shingles that occur once, less than this often, and more often follow each other in a prefix.
FREQUENT = 16

#: Bits that tell sets of near copies apart which share most of their shingles.
MARKS = 256
_MARK_NAMES = [f"mark{i}" for i in range(MARKS // 64)]

_WORD, _SHINGLE = RangeHasher(21), RangeHasher(22)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles (48-bit hashes) of all rows, and where each row's begin.

    A text of fewer words has one shingle of all its words; letters A to Z count as small.
    """
    hashes = words.hashes(_WORD, lower=True)
    starts = words.runs(length)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < length))
    keys = np.concatenate(
        [_SHINGLE.ranges(hashes, starts, starts + length), _SHINGLE.ranges(hashes, words.bounds[short], words.bounds[short + 1])]
    )
    rows = np.concatenate([words.row[starts], short])
    keys = (keys >> np.uint64(16)).astype(np.int64)
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.searchsorted(rows[new], np.arange(words.n_rows + 1))


def spare(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``n`` may have beyond those it must share."""
    return n - -(-n * percent // 100)


def _signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Size, two hashes and the marks of every set."""
    for batch in batches:
        for words in words_of(batch["text"]):
            keys, bounds = shingle_sets(words, length)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            spread = mix(keys.astype(np.uint64))
            first, second = (np.zeros(words.n_rows, dtype=np.int64) for _ in range(2))
            if len(full):
                first[full] = np.add.reduceat(spread, bounds[full]).astype(np.int64)
                second[full] = np.bitwise_xor.reduceat(mix(spread), bounds[full]).astype(np.int64)
            flips = np.bincount(np.repeat(np.arange(words.n_rows), n) * MARKS + keys % MARKS, minlength=words.n_rows * MARKS)
            marks = np.packbits((flips & 1).astype(bool).reshape(-1, MARKS), axis=1).view(np.int64)
            own = batch.slice(words.first_row, words.n_rows)
            yield pa.record_batch(
                [own["key"], own["row"], own["text_key"], pa.array(n, pa.int32()), pa.array(first), pa.array(second), *map(pa.array, marks.T.copy())],
                names=["key", "row", "text_key", "n", "first", "second", *_MARK_NAMES],
            )


def _number(key: str, text: str) -> Column:
    """The key of a row, or a number made from its text where it has none."""
    return F.coalesce(F.col(key).cast("long"), F.xxhash64(F.lit("no key"), F.col(text)))


def keep_one_per_group(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest ``key`` of every group of similar texts, with all its columns.

    Of repeated rows one stays.  A row without a key stays only where no row of
    its group has one; of several such rows one stays.
    """
    groups = _grouped(df.select(F.col(key).alias("row"), F.col(text).alias("text")), "text", SHINGLE_WORDS, PERCENT)
    first = groups.where(F.col("row") == F.coalesce("least", "group")).select(F.col("row").alias("_row")).distinct()
    chosen = df.withColumn("_row", _number(key, text)).join(first, "_row", "left_semi").drop("_row")
    return chosen.withColumn("_text", F.xxhash64(text)).dropDuplicates([key, "_text"]).drop("_text")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """Those pairs of classes whose whole sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct()
    keys = stored(classes.select("id", "text_key").join(wanted, "id"), "wanted")

    def both(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.repeat(batch["text_key"].to_numpy().view(np.uint64), 2)  # so that the sketch marks every one of them

    marked = docs.sparkSession.sparkContext.broadcast(sketch_repeated(keys.select("text_key"), both, width_bits(8 * keys.count())))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["text_key"].to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(marked.value.may_repeat(known)))
            for words in words_of(batch["text"]):
                own, bounds = shingle_sets(words, length)
                packed = [own[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                rows = batch.slice(words.first_row, words.n_rows)
                yield pa.record_batch([rows["row"], rows["text_key"], pa.array(packed, pa.binary())], names=["id", "text_key", "own"])

    made = docs.mapInArrow(sets, "id long, text_key long, own binary")
    known = stored(made.join(keys, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("id", "own"), "sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(batch[name][i].as_buffer(), dtype=np.int64) for name in ("x", "y"))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    one = known.select(F.col("id").alias("a"), F.col("own").alias("x"))
    other = known.select(F.col("id").alias("b"), F.col("own").alias("y"))
    return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), "similar")


def _postings(docs: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """The shingles in the longest prefix of every class that other texts may hold too.

    ``place`` is a shingle's place in the common order, ``single`` the number of
    shingles in the set that no other text holds.
    """
    shingles = classes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in words_of(batch["text"]):
            yield shingle_sets(words, length)[0].astype(np.uint64)

    seen = docs.sparkSession.sparkContext.broadcast(sketch_levels(docs, keys_of, width_bits(shingles), (2, FREQUENT)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, often = seen.value
        for batch in batches:
            for words in words_of(batch["text"]):
                keys, bounds = shingle_sets(words, length)
                n = np.diff(bounds)
                row = np.repeat(np.arange(words.n_rows), n)
                shared = twice.may_repeat(keys.astype(np.uint64))
                single = n - np.bincount(row[shared], minlength=words.n_rows)
                longest = spare(n, percent) + MOST_MATCHES
                open_ = shared & (single < longest)[row]
                keys, row = keys[open_], row[open_]
                order = np.argsort(2 * row + often.may_repeat(keys.astype(np.uint64)), kind="stable")
                keys = keys[order]  # rows stay where they are
                place = single[row] + np.arange(len(row)) - np.searchsorted(row, row)
                inside = place < longest[row]
                keys, row, place = keys[inside], row[inside], place[inside]
                own = batch.slice(words.first_row, words.n_rows).select(["row", "text_key"]).take(pa.array(row))
                numbers = [pa.array(x[row], pa.int32()) for x in (n, single)]
                yield pa.record_batch(
                    [*own.columns, *numbers, pa.array(keys), pa.array(place, pa.int32())],
                    names=["id", "text_key", "n", "single", "key", "place"],
                )

    made = docs.mapInArrow(prefixes, "id long, text_key long, n int, single int, key long, place int")
    return stored(made.join(classes.select("id", "text_key"), ["id", "text_key"], "left_semi").drop("text_key"), "postings")


def _needed(x: str, y: str, percent: int) -> Column:
    """Shingles that two sets of these sizes must share."""
    return F.ceil((F.col(f"{x}.n") + F.col(f"{y}.n")) * percent / (100 + percent) - 1e-6)


def _with_centres(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of every class with the plainest class that has a prefix shingle in common with it."""
    centre = F.min_by(F.struct("id", "n", "single"), F.struct("single", "id")).alias("y")
    centres = postings.groupBy("key").agg(centre, F.count("*").alias("frequency")).where("frequency > 1").select("key", "y")
    pairs = postings.alias("x").join(centres, "key").where(F.col("x.id") != F.col("y.id"))
    fits = F.least(F.col("x.n") - F.col("x.single"), F.col("y.n") - F.col("y.single")) >= _needed("x", "y", percent)
    return pairs.where(fits).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def _choose_matches(n: int, places: np.ndarray, frequencies: np.ndarray, percent: int) -> int:
    """Matches that a class asks for: those that promise the fewest candidates.

    ``places`` and ``frequencies`` are those of its prefix shingles that other classes hold.
    """
    base = int(spare(np.int64(n), percent))
    costs = [(frequencies[places < base + m] - 1).sum() / m for m in range(1, min(MOST_MATCHES, n - base) + 1)]
    return 1 + int(np.argmin(costs))


def _candidates(postings: DataFrame, roots: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different groups that share enough of their prefixes."""
    grouped = postings.join(roots, postings["id"] == roots["node"], "left").select(
        postings["*"], F.coalesce("root", "id").alias("root")
    )
    counts = grouped.groupBy("key").agg(F.count("*").alias("frequency"), F.min("root").alias("low"), F.max("root").alias("high"))
    known = grouped.join(counts.where("low <> high").select("key", "frequency"), "key")
    own = known.groupBy("id", "n", "single", "root").agg(F.collect_list(F.struct("place", "key", "frequency")).alias("own"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, lengths = batch["own"].flatten(), batch["own"].value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            place, frequency = values.field("place").to_numpy(), values.field("frequency").to_numpy()
            sizes = batch["n"].to_numpy()
            matches = np.array(
                [_choose_matches(int(n), place[e - k : e], frequency[e - k : e], percent) for n, e, k in zip(sizes, ends, lengths, strict=True)],
                dtype=np.int32,
            )
            row = np.repeat(np.arange(batch.num_rows), lengths)
            inside = np.flatnonzero(place < (spare(sizes, percent) + matches)[row])
            kept = batch.select(["id", "n", "single", "root"]).take(pa.array(row[inside]))
            more = [values.field("key").take(pa.array(inside)), pa.array(place[inside]), pa.array(matches[row[inside]])]
            yield pa.record_batch([*kept.columns, *more], names=["id", "n", "single", "root", "key", "place", "matches"])

    offers = stored(own.mapInArrow(prefixes, "id long, n int, single int, root long, key long, place int, matches int"), "prefixes")
    marked = offers.join(classes.select("id", *_MARK_NAMES), "id")
    x, y = marked.alias("x"), marked.alias("y")
    needed, matches = _needed("x", "y", percent), F.least("x.matches", "y.matches")
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
    for side in "xy":  # the first shared shingles of a similar pair lie this far in front
        near &= F.col(f"{side}.n") - F.col(f"{side}.single") >= needed
        near &= F.col(f"{side}.n") - F.col(f"{side}.place") + matches > needed
    apart = sum(F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in _MARK_NAMES)
    near &= apart <= F.col("x.n") + F.col("y.n") - 2 * needed
    pairs = x.join(y, near).groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return pairs.agg(F.count("*").alias("shared"), F.first(matches).alias("matches")).where("shared >= matches").select("a", "b")


def _grouped(df: DataFrame, text: str, length: int, percent: int) -> DataFrame:
    """``key`` and number (``row``) of every row, its shingles ``n``, its ``group`` and the ``least`` key in that.

    Rows without a key have a number too, so that they link others like any row.
    A group is named by one of its numbers; ``least`` is null where no row has a key.
    """
    docs = df.select(
        F.col("row").cast("long").alias("key"), _number("row", text).alias("row"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")
    )
    schema = "key long, row long, text_key long, n int, first long, second long, " + ", ".join(f"{name} long" for name in _MARK_NAMES)
    signed = stored(docs.mapInArrow(lambda batches: _signatures(batches, length), schema), "signatures")
    own = signed.where("n > 0").groupBy("n", "first", "second").agg(F.min(F.struct("row", "text_key")).alias("one"), F.min("key").alias("key"), *[F.min(m).alias(m) for m in _MARK_NAMES])
    classes = stored(own.select(F.col("one.row").alias("id"), "n", "first", "second", "one.text_key", "key", *_MARK_NAMES), "classes")

    postings = _postings(docs, classes, length, percent)
    close = _verified(stored(_with_centres(postings, percent), "pairs"), docs, classes, length, percent)
    roots = component_roots(close)
    across = _verified(stored(_candidates(postings, roots, classes, percent), "pairs"), docs, classes, length, percent)
    roots = component_roots(close.unionAll(across))

    named = classes.join(roots, classes["id"] == roots["node"], "left").select("n", "first", "second", "key", F.coalesce("root", "id").alias("group"))
    least = named.groupBy("group").agg(F.min("key").alias("least"))
    known = named.drop("key").join(least, "group")
    return signed.join(known, ["n", "first", "second"], "left").select(
        "key", "row", "n", F.coalesce("group", "row").alias("group"), F.when(F.col("group").isNull(), F.col("key")).otherwise(F.col("least")).alias("least")
    )


def similar_groups(df: DataFrame, text: str = "text", length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Add ``n_shingles`` and ``group``: rows linked by similarity, directly or through others, share a group.

    ``df`` has a whole number ``row`` per row; a group's number is its smallest
    ``row``.  Null texts and texts without words have no shingles and are alone.
    Numbers should be unique: rows with one number count as linked where both
    have links.  Rows without a number link others all the same; a group of
    nothing but such rows has no number.  Only ``row``, ``n_shingles`` and
    ``group`` come back, once per row.
    """
    return _grouped(df, text, length, percent).select(
        F.col("key").alias("row"), F.col("n").cast("long").alias("n_shingles"), F.col("least").alias("group")
    )
