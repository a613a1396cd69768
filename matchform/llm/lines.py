"""Removal of boilerplate lines that many sites share.

A line is spread where it stands on at least ``min_sites`` distinct sites.
Lines that occur less often than that can't qualify and go first.  A HyperLogLog
sketch per remaining line estimates its number of sites; only estimates near the
threshold are settled by an exact distinct count.

The lines of a text that was copied to many sites are spread too, but the copies
hold little else.  So a spread line is boilerplate only where half as many sites
show it on pages that mostly consist of other text.  It then goes from every page,
copies and short pages included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.tables import stored

#: Sites from which on a line is boilerplate.
MIN_SITES = 8
#: Sketches hold 2**SKETCH_BITS registers: a relative error of about 1.6 %.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are counted exactly (over five standard errors).
NEAR = 0.1
#: Pages with a larger share of spread lines may be copies, and don't tell boilerplate from copied text.
MOST_SPREAD = 0.5


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line), F.length(F.trim(line)))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines on at least ``min_sites`` sites; ``lines`` has ``line`` (key) and ``site``."""
    frequent = lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    seen = lines.join(frequent, "line", "left_semi")
    sketched = seen.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    clear = sketched.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    unclear = sketched.where(F.col("sites").between(min_sites * (1 - NEAR), min_sites * (1 + NEAR))).select("line")
    exact = seen.join(unclear, "line", "left_semi").groupBy("line", "site").count().groupBy("line").count()
    return clear.unionAll(exact.where(F.col("count") >= min_sites).select("line"))


def boilerplate_lines(found: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of those spread lines that stand among other text on half of ``min_sites`` sites.

    ``found`` has a row for every place of a spread line: ``_text``, ``site``,
    ``line``, its ``place`` and ``length``, and the length of ``all`` lines of the text.
    """
    places = F.collect_set(F.struct("place", "length"))  # copies repeat the same places
    spread = F.aggregate(places, F.lit(0).cast("long"), lambda total, x: total + x["length"])
    pages = found.groupBy("_text").agg(spread.alias("spread"), F.first("all").alias("all"))
    mixed = pages.where(F.col("spread") <= MOST_SPREAD * F.col("all")).select("_text")
    shown = found.select("_text", "site", "line").distinct().join(mixed, "_text", "left_semi")
    return spread_lines(shown.select("line", "site"), (min_sites + 1) // 2)


def remove_spread_lines(df: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Take boilerplate lines out of ``text`` and add ``n_lines`` and ``n_removed``, in place of columns of these names.

    Lines are compared without surrounding spaces; blank lines never count.  A
    null site is no site.  Null texts stay null, with no lines; texts of nothing
    but boilerplate become empty.  Lines that are spread only because whole texts
    were copied stay: copies are for the near-duplicate operators.  Repeated rows
    are treated alike.  Other columns stay.
    """
    key = F.xxhash64(text)
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    sized = F.transform(lines, lambda x: F.struct(line_key(x).alias("line"), F.length(F.trim(x)).alias("length")))
    whole = F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + F.length(F.trim(x)))
    texts = df.select(key.alias("_text"), F.col(site).alias("site"), whole.alias("all"), sized.alias("lines"))  # once a text, not once a line
    each = texts.select("_text", "site", "all", F.posexplode("lines").alias("place", "own"))
    each = each.select("_text", "site", "all", "place", "own.line", "own.length")
    found = stored(each.join(spread_lines(each.select("line", "site"), min_sites), "line", "left_semi"), "spread-lines")
    by_text = found.join(boilerplate_lines(found, min_sites), "line", "left_semi").groupBy("_text").agg(F.collect_set("line").alias("_spread"))
    joined = df.withColumn("_text", key).join(by_text, "_text", "left")

    kept = F.filter(F.split(text, "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("_spread", line_key(x)))
    cleaned = joined.withColumn("_kept", F.when(F.col("_spread").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(text)))
    before = F.coalesce(F.size(lines), F.lit(0))
    after = F.coalesce(F.size(F.filter(F.split("_kept", "\n"), lambda x: F.trim(x) != "")), F.lit(0))
    return cleaned.select(
        *[F.col("_kept").alias(c) if c == text else F.col(c) for c in df.columns if c not in ("n_lines", "n_removed")],
        before.alias("n_lines"),
        (before - after).alias("n_removed"),
    )
