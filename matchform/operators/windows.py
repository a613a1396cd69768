"""Running window features over each team's season.

Every feature is a function of strictly earlier rows of the same group
(``team_id``, ``season``) in a fixed order.  Three plans compute the same values:

* ``block=None``: one window per group.  One shuffle, but a group is one task,
  so a team holding a large share of all rows becomes a straggler.
* ``ranges=<column>``: rows are sorted into ranges of about equal size by group
  and that column, the first of the order, and each range is a block (below).
  However many rows one group has, no task gets more than a range of them.
* ``block=<column>``: an exact two-level prefix sum.  Rows are windowed within
  (group, block), where the block column (the month of kick-off) is
  non-decreasing in the order.  A small table of per-block totals and last-n
  tails gives each block the sums of all earlier blocks, joined back on
  (group, block).  A hot group is then spread over one task per block.

Expressions are written as SQL text, so a plan with dozens of window columns
is built with a few calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import new_work_dir

EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningSpec:
    """What to accumulate over earlier rows of each group.

    ``order`` holds SQL sort keys such as ``"datetime ASC NULLS FIRST"``.
    ``sums`` get ``<prefix>sum_<c>`` (sum of non-null earlier values, 0 when
    there are none), ``lasts`` get ``<prefix>last_<c>`` (sum over at most
    ``n`` immediately earlier rows), ``maxes`` get ``<prefix>max_<c>``
    (largest earlier value, NULL when none), and every row gets ``<prefix>before``,
    the number of earlier rows, and ``<prefix>position`` (1-based).
    """

    group: Sequence[str]
    order: Sequence[str]
    sums: Sequence[str] = ()
    lasts: Sequence[str] = ()
    maxes: Sequence[str] = ()
    n: int = 3
    prefix: str = "_run_"
    block: str | None = None
    ranges: str | None = None


def _q(name: str) -> str:
    return f"`{name}`"


def _cols(names) -> str:
    return ", ".join(_q(c) for c in names)


def running(df: DataFrame, spec: RunningSpec) -> DataFrame:
    """Add the running columns of ``spec`` to every row of ``df``."""
    if spec.ranges:
        return _running_blocked(in_ranges(df, spec), replace(spec, block=f"{spec.prefix}range")).drop(f"{spec.prefix}range")
    if spec.block is None:
        return _running_single(df, spec)
    return _running_blocked(df, spec)


def in_ranges(df: DataFrame, spec: RunningSpec) -> DataFrame:
    """Number the ranges of rows by group and time, as large as the session sizes its partitions.

    Rows that are equal in these columns share a range.  The table is stored, so
    that every later step sees the same ranges.
    """
    dealt = df.repartitionByRange(*[F.col(c) for c in (*spec.group, spec.ranges)])
    numbered = dealt.withColumn(f"{spec.prefix}range", F.spark_partition_id())
    path = new_work_dir(df.sparkSession, "ranges")
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def _running_single(df: DataFrame, spec: RunningSpec) -> DataFrame:
    p, n = spec.prefix, spec.n
    group = _cols(spec.group)
    position = f"{p}position"
    # Sort once for the position; every other window orders by it alone.
    ordered = df.selectExpr(
        "*", f"CAST(row_number() OVER (PARTITION BY {group} ORDER BY {', '.join(spec.order)}) AS INT) AS {position}"
    )
    w = f"PARTITION BY {group} ORDER BY {position}"
    exprs = [f"CAST({position} - 1 AS BIGINT) AS {p}before"]
    exprs += [f"coalesce(sum({_q(c)}) OVER ({w} {EARLIER}), 0) AS {p}sum_{c}" for c in spec.sums]
    exprs += [
        f"coalesce(sum({_q(c)}) OVER ({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0) AS {p}last_{c}"
        for c in spec.lasts
    ]
    exprs += [f"max({_q(c)}) OVER ({w} {EARLIER}) AS {p}max_{c}" for c in spec.maxes]
    return ordered.selectExpr("*", *exprs)


def _running_blocked(df: DataFrame, spec: RunningSpec) -> DataFrame:
    p, n = spec.prefix, spec.n
    keys = [*spec.group, spec.block]
    keys_sql = _cols(keys)
    pos, cnt = f"{p}pos", f"{p}cnt"

    # 1. Inside each (group, block): position (one sort by the full order),
    #    then earlier-in-block sums and last-n sums ordered by position.
    ordered = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY {', '.join(spec.order)}) - 1 AS {pos}"
    )
    wp = f"PARTITION BY {keys_sql} ORDER BY {pos}"
    inner = [f"count(1) OVER ({wp} {WHOLE}) AS {cnt}"]
    inner += [f"sum({_q(c)}) OVER ({wp} {EARLIER}) AS {p}in_{c}" for c in spec.sums]
    inner += [f"sum({_q(c)}) OVER ({wp} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {p}inlast_{c}" for c in spec.lasts]
    inner += [f"max({_q(c)}) OVER ({wp} {EARLIER}) AS {p}inmax_{c}" for c in spec.maxes]
    rows = ordered.selectExpr("*", *inner)

    # 2. Per block: row count, totals (from its last row) and its last n rows.
    tail = ", ".join([f"{pos} AS pos"] + [f"{_q(c)} AS {_q(c)}" for c in spec.lasts])
    aggs = [F.expr(f"max({cnt}) AS {p}rows")]
    aggs += [
        F.expr(f"max_by(coalesce({p}in_{c}, 0) + coalesce({_q(c)}, 0), {pos}) AS {p}tot_{c}") for c in spec.sums
    ]
    aggs += [F.expr(f"max_by(greatest({p}inmax_{c}, {_q(c)}), {pos}) AS {p}topmax_{c}") for c in spec.maxes]
    aggs.append(F.expr(f"array_sort(collect_list(struct({tail}))) AS {p}tail"))
    blocks = rows.filter(f"{pos} >= {cnt} - {n}").groupBy(*keys).agg(*aggs)

    # 3. Per group, in block order: totals of all earlier blocks and the last
    #    n rows before the block.  One row per block, so groups stay small.
    wg = f"PARTITION BY {_cols(spec.group)} ORDER BY {_q(spec.block)}"
    offsets = [f"coalesce(sum({p}rows) OVER ({wg} {EARLIER}), 0) AS {p}prior_rows"]
    offsets += [f"coalesce(sum({p}tot_{c}) OVER ({wg} {EARLIER}), 0) AS {p}prior_{c}" for c in spec.sums]
    offsets += [f"max({p}topmax_{c}) OVER ({wg} {EARLIER}) AS {p}priormax_{c}" for c in spec.maxes]
    offsets.append(f"flatten(collect_list({p}tail) OVER ({wg} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)) AS {p}carry")
    blocks = blocks.selectExpr(*[_q(k) for k in keys], *offsets)

    # 4. Join the offsets back and combine.
    out = rows.join(blocks, keys, "left")
    final = [
        f"CAST({p}prior_rows + {pos} AS BIGINT) AS {p}before",
        f"CAST({p}prior_rows + {pos} + 1 AS INT) AS {p}position",
    ]
    final += [f"{p}prior_{c} + coalesce({p}in_{c}, 0) AS {p}sum_{c}" for c in spec.sums]
    final += [f"greatest({p}priormax_{c}, {p}inmax_{c}) AS {p}max_{c}" for c in spec.maxes]
    for c in spec.lasts:
        kind = "DOUBLE" if df.schema[c].dataType.typeName() in ("double", "float") else "BIGINT"
        need = f"({n} - {pos})"
        start = f"greatest(size({p}carry) - {need} + 1, 1)"
        carry_sum = (
            f"aggregate(slice({p}carry, {start}, {need}), CAST(0 AS {kind}), "
            f"(acc, x) -> acc + CAST(coalesce(x.{_q(c)}, 0) AS {kind}))"
        )
        within = f"coalesce({p}inlast_{c}, 0)"
        final.append(f"CASE WHEN {pos} < {n} THEN {within} + {carry_sum} ELSE {within} END AS {p}last_{c}")
    internal = {pos, cnt, f"{p}carry", f"{p}prior_rows"}
    internal |= {f"{p}in_{c}" for c in spec.sums} | {f"{p}prior_{c}" for c in spec.sums}
    internal |= {f"{p}inlast_{c}" for c in spec.lasts}
    internal |= {f"{p}inmax_{c}" for c in spec.maxes} | {f"{p}priormax_{c}" for c in spec.maxes}
    kept = [_q(c) for c in out.columns if c not in internal]
    return out.selectExpr(*kept, *final)


def month_block(ts: Column) -> Column:
    """The block of a row for the blocked plan: the month of its kick-off."""
    return F.date_trunc("month", ts)


def order_sql(column: str, nulls_last: bool = False) -> str:
    """An ascending SQL sort key for ``column``."""
    return f"{_q(column)} ASC NULLS {'LAST' if nulls_last else 'FIRST'}"
