"""Line-first cleaning: drop failing lines, then documents that lose too much.

Each line is judged alone:

* punctuation: no sentence ends in it, or doubled marks and symbols follow more
  than a tenth of its words,
* navigation: separators stand between its words as in a menu,
* boilerplate: a phrase of page furniture, in a line short enough to be nothing else.

What is left must hold at least half of the document's characters.  Documents
also fail on length and repetition of the whole text, before any line goes.
Everything is a column expression, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words that a document needs.
MIN_WORDS = 10
#: Largest share of words in repeated windows, in percent.
MOST_REPEATED = 20
WINDOW = 5
#: Smallest share of characters that must be left after cleaning.
LEAST_KEPT = 0.5

_CLOSED = r"""["'”’»)\]]*(\s|$)"""
SENTENCE_END = f"[.!?]{_CLOSED}"
#: Full stops and question marks of Chinese, Indic, Urdu, Arabic and Ethiopic script; only lines without a plain one are searched for them.
OTHER_SENTENCE_END = f"[…。！？।॥۔؟።]{_CLOSED}"
NOISE_MARK = r"([!?#*$%&|<>~=_^])\1"
SEPARATOR = r"(^|\s)[|»›•·>/]+(\s|$)"
FURNITURE = (
    r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|sign (in|up)|log ?in"
    r"|subscribe|newsletter|click here|read more|share this|follow us|back to top|skip to content)\b"
)
#: Longer lines are text that happens to name such a thing.
FURNITURE_WORDS = 12


def failing_line(line: Column) -> Column:
    """Whether a line fails a rule; blank lines pass."""
    words = F.regexp_count(line, F.lit(WORD))
    punctuation = ~(line.rlike(SENTENCE_END) | line.rlike(OTHER_SENTENCE_END)) | (10 * F.regexp_count(line, F.lit(NOISE_MARK)) > words)
    navigation = (F.regexp_count(line, F.lit(SEPARATOR)) >= 3) & (4 * F.regexp_count(line, F.lit(SEPARATOR)) > words)
    furniture = (words <= FURNITURE_WORDS) & line.rlike(FURNITURE)
    return (words > 0) & (punctuation | navigation | furniture)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once in the array."""

    def windows(own: Column) -> Column:
        starts = F.when(F.size(own) >= WINDOW, F.sequence(F.lit(0), F.size(own) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(WINDOW)]))

    return _let(_let(words, windows), _covered)


def _covered(windows: Column) -> Column:
    """Sort windows by hash, keep those with an equal neighbour, and add up what they cover in text order."""

    def repeats(ordered: Column) -> Column:
        def same(e: Column, i: Column) -> Column:
            return (e["h"] == F.get(ordered, i - 1)["h"]) | (e["h"] == F.get(ordered, i + 1)["h"])

        return F.transform(F.filter(ordered, lambda e, i: F.coalesce(same(e, i), F.lit(False))), lambda e: e["at"])

    def total(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    counted = _let(marked, lambda ordered: _let(F.sort_array(repeats(ordered)), total))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(counted)


def judge_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the cleaned text, the counts behind the verdict, and ``kept``, in place of any columns of these names.

    New columns: ``cleaned``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` and ``kept``.  Null texts count as
    empty; they have no words and fail.  Repeated rows are judged alike.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    split = df.withColumns({"_words": F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), "_lines": F.split(value, "\n")})
    full = F.filter("_lines", lambda x: x.rlike(WORD))
    counted = split.withColumns(
        {
            "cleaned": F.array_join(F.filter("_lines", lambda x: ~failing_line(x)), "\n"),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": (F.size(full) - F.size(F.array_distinct(full))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        }
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = F.char_length("cleaned") >= LEAST_KEPT * F.char_length(value)
    return counted.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & enough).drop("_words", "_lines")
