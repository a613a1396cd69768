"""How far the sources of each language are apart in the terms they use.

Every kept term has a number within its language.  For each source and each
count, a bitmap tells which terms occur that often there; 64 terms make one row.
Two sources then need no join on terms: the bits that two bitmaps share, counted,
say how many terms have that pair of counts, and all of them add the same amount.
Terms that a source lacks are the complement of its bitmaps.

Shares of terms are whole billionths and every sum is one of whole numbers, so
results don't depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.tables import numbered, stored
from matchform.llm.words import words_of

#: Documents of its language that a term must stand in.
LEAST_DOCS = 3
#: Terms that a source is told apart by, at most.
MOST_TERMS = 200
#: Terms whose bitmaps one task compares.
SEGMENT = 1 << 16
#: Text that a task counts terms in before it hands them on.
SLICE_BYTES = 1 << 22

_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, per language and source, slice by slice."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], names=["lang", "source"])
        own, group = np.unique([f"{len(g['lang'])} {g['lang']}{g['source']}" for g in groups.to_pylist()], return_index=True, return_inverse=True)[1:]
        for words in words_of(batch["text"], _NO_LETTER, SLICE_BYTES):
            terms = words.strings(lower=True).dictionary_encode()
            size = max(1, len(terms.dictionary))
            in_doc, n = np.unique(words.row * size + terms.indices.to_numpy(), return_counts=True)
            keys, place = np.unique(group[words.first_row + in_doc // size] * size + in_doc % size, return_inverse=True)
            owner = groups.take(pa.array(own[keys // size]))
            yield pa.record_batch(
                {
                    "lang": owner.field("lang"),
                    "source": owner.field("source"),
                    "term": terms.dictionary.take(pa.array(keys % size)),
                    "n": pa.array(np.bincount(place, weights=n, minlength=len(keys)).astype(np.int64)),
                    "docs": pa.array(np.bincount(place, minlength=len(keys)).astype(np.int64)),
                }
            )


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, where ``size`` terms are kept."""
    return F.expr(f"1 + (cast(1000000000 as decimal(20, 0)) * ({count} + 1)) div greatest({total} + size, 1)")


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(table: pa.Table) -> pa.Table:
    """The sums over one segment of terms for every ordered pair of sources.

    Rows with the count 0 come once a source: they hold its share of missing
    terms, and how many terms the segment has.
    """
    sources = table["source"].combine_chunks().dictionary_encode()
    number = sources.indices.to_numpy()
    word, p, n = (table[name].to_numpy() for name in ("word", "p", "n"))
    bits = table["bits"].to_numpy().view(np.uint64)
    terms = int(table["terms"].to_numpy().max())
    missing = np.zeros(len(sources.dictionary), dtype=np.int64)
    missing[number[n == 0]] = p[n == 0]
    word = word - word.min()
    known = np.zeros((len(missing), SEGMENT // 64), dtype=np.uint64)
    np.bitwise_or.at(known, (number, word), bits)
    order = np.lexsort((word, number))
    order = order[n[order] > 0]
    edges = np.searchsorted(number[order], np.arange(len(missing) + 1))
    own = [(word[part], p[part], bits[part]) for part in (order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))]

    found: dict[str, list] = {"source": [], "item": [], "value": []}
    for x, (x_word, x_p, x_bits) in enumerate(own):
        for y, (y_word, y_p, y_bits) in enumerate(own[:x]):
            first = np.searchsorted(y_word, x_word)
            several = np.searchsorted(y_word, x_word, side="right") - first
            i = np.repeat(np.arange(len(x_word)), several)
            j = np.arange(len(i)) + np.repeat(first - np.cumsum(several) + several, several)
            cells = np.concatenate(
                [
                    np.bitwise_count(x_bits[i] & y_bits[j]),
                    np.bitwise_count(x_bits & ~known[y][x_word]),
                    np.bitwise_count(y_bits & ~known[x][y_word]),
                    [terms - np.bitwise_count(known[x] | known[y]).sum(dtype=np.int64)],
                ]
            ).astype(np.int64)
            ps = np.concatenate([x_p[i], x_p, np.full(len(y_p), missing[x]), missing[x : x + 1]])
            qs = np.concatenate([y_p[j], np.full(len(x_p), missing[y]), y_p, missing[y : y + 1]])
            found["source"] += [x, y]
            found["item"] += [y, x]
            found["value"] += [int((cells * _apart(ps, qs)).sum()), int((cells * _apart(qs, ps)).sum())]
    names = [sources.dictionary.take(pa.array(found[side], pa.int32())) for side in ("source", "item")]
    lang = pa.array([table["lang"][0].as_py()] * len(found["value"]), pa.string())
    return pa.table({"lang": lang, "source": names[0], "item": names[1], "value": pa.array(found["value"], pa.int64())})


def audit_sources(df: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Compare the term shares of every source with those of the others and of its language.

    ``df`` has ``lang``, ``source`` and ``text``; null counts as empty in all of
    them, other columns don't matter, and repeated rows count as often as they
    come.  Terms are runs of letters, A to Z as small ones, that stand in
    ``least_docs`` documents of their language.  The result has two parts:

    ``pair``  every other source of the language (``item``), the farthest first
    ``term``  the terms (``item``) that the source uses more than its language
              does, the most telling ``most_terms`` of them

    ``value`` is the chi-square distance in billionths, ``rank`` counts from 1.
    Sources without terms are compared too; a source alone in its language has
    no pairs.  The pairs of a language are as many as its sources squared.
    """
    group = ["lang", "source"]
    texts = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*group, "text")])
    made = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = stored(made.groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    terms = numbered(stored(terms.drop("docs"), "terms"), ["lang"], ["term"], "id")
    kept = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"), F.sum("all").alias("lang_total"))
    totals = kept.groupBy(*group).agg(F.sum("n").alias("total"))
    groups = stored(texts.select(*group).distinct().join(totals, group, "left").join(sizes, "lang", "left").na.fill(0), "sources")

    bitmaps = kept.groupBy(*group, F.expr("id div 64").alias("word"), "n").agg(F.expr("bit_or(shiftleft(1L, cast(id % 64 as int)))").alias("bits"))
    present = bitmaps.join(groups, group).select(
        *group, F.expr(f"word div {SEGMENT // 64}").alias("segment"), "word", "n", _share("n", "total").alias("p"), "bits", F.lit(0).cast("long").alias("terms")
    )
    segments = groups.withColumn("segment", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0) div {SEGMENT})")))
    absent = segments.select(
        *group,
        "segment",
        (F.col("segment") * (SEGMENT // 64)).alias("word"),
        F.lit(0).cast("long").alias("n"),
        _share("0", "total").alias("p"),
        F.lit(0).cast("long").alias("bits"),
        F.least(F.lit(SEGMENT), F.col("size") - F.col("segment") * SEGMENT).alias("terms"),
    )
    compared = present.unionAll(absent).groupBy("lang", "segment").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = compared.groupBy(*group, "item").agg(F.sum("value").alias("value")).select(*group, F.lit("pair").alias("part"), "item", "value")

    shares = kept.join(groups, group).select(*group, F.col("term").alias("item"), _share("n", "total").alias("p"), _share("all", "lang_total").alias("q"))
    telling = shares.where("p > q").select(*group, F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    best = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    ranked = telling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionAll(ranked)
