"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are dealt into parts, and each part orders its vectors by the signs of
their components and cuts them into blocks of neighbours.  A block knows the
largest and smallest value of every component (term).  For a query, the sum of
what each term can give at most bounds every score in the block.  Queries visit
blocks from the highest bound down, score them through the block's own rows, and
stop when the next bound is below their k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.tables import stored

BLOCK = 64
PART_VECTORS = 16_384
PART_QUERIES = 4_096
#: Queries that visit blocks together.
TOGETHER = 256
RESULT = "query long, query_id long, vec_id long, score long"


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with 0."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _longest(table: pa.Table) -> int:
    return max(pa.compute.max(pa.compute.list_value_length(table["vector"])).as_py() or 0, 1)


def best_in_part(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[pa.Table]:
    """The k best of a part's vectors for each query, ties to the smaller id."""
    width = max(_longest(queries), _longest(vectors))
    data, asked = matrix(vectors["vector"], width), matrix(queries["vector"], width)
    spread = np.argsort(-data.var(axis=0))[:24]
    order = np.argsort((data[:, spread] > 0) @ (1 << np.arange(len(spread))[::-1]), kind="stable")
    data, rows = data[order], vectors["row"].to_numpy()[order]
    ids = vectors["vec_id"].to_numpy()[order]
    n_blocks = -(-len(data) // BLOCK)
    fill = n_blocks * BLOCK - len(data)  # the last row stands in; its copies have no row number
    data = np.concatenate([data, np.repeat(data[-1:], fill, axis=0)]).reshape(n_blocks, BLOCK, width)
    rows = np.concatenate([rows, np.full(fill, -1)]).reshape(n_blocks, BLOCK)
    ids = np.concatenate([ids, np.zeros(fill, dtype=ids.dtype)]).reshape(n_blocks, BLOCK)
    most, least = data.max(axis=1), data.min(axis=1)

    query_rows, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
    for at in range(0, len(asked), TOGETHER):
        own, own_rows = asked[at : at + TOGETHER], query_rows[at : at + TOGETHER]
        bounds = np.maximum(own, 0) @ most.T + np.minimum(own, 0) @ least.T
        visits = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(own), k), -np.inf)
        found = np.full((len(own), k), -1, dtype=np.int64)
        active = np.arange(len(own))
        for turn in range(n_blocks):
            blocks = visits[active, turn]
            going = bounds[active, blocks] >= scores[active, -1]
            active, blocks = active[going], blocks[going]
            if not len(active):
                break
            new = np.einsum("qbw,qw->qb", data[blocks], own[active], optimize=True)
            new[(rows[blocks] < 0) | (rows[blocks] == own_rows[active, None])] = -np.inf
            all_scores = np.concatenate([scores[active], new], axis=1)
            all_ids = np.concatenate([found[active], ids[blocks]], axis=1)
            top = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[active] = np.take_along_axis(all_scores, top, axis=1)
            found[active] = np.take_along_axis(all_ids, top, axis=1)
        query, rank = np.nonzero(scores > -np.inf)
        columns = [own_rows[query], query_ids[at : at + TOGETHER][query], found[query, rank], scores[query, rank].astype(np.int64)]
        yield pa.table(dict(zip(("query", "query_id", "vec_id", "score"), columns, strict=True)))


def top_matches(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``queries`` says which rows ask.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer rows where the table has fewer.  Rows
    without id or vector, or with a null component, take no part.  Rows that
    share an id are candidates of their own, also for each other.  Vectors of
    unequal length count as filled up with 0.  Products are exact up to 2**53.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    typed = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), queries.alias("asks"))
    rows = stored(typed.withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, turns = 1 + n // PART_VECTORS, 1 + asking // PART_QUERIES

    own, other = F.pmod(F.hash("row"), F.lit(parts)), F.pmod(F.hash("row"), F.lit(turns))
    right = rows.select("row", "vec_id", "vector", own.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    left = rows.where("asks").select(
        "row", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), other.alias("turn")
    )

    def search(queries: pa.Table, part: pa.Table) -> pa.Table:
        empty = pa.table({name: pa.array([], pa.int64()) for name in ("query", "query_id", "vec_id", "score")})
        found = best_in_part(queries, part, k) if len(queries) and len(part) else []
        return pa.concat_tables([empty, *found])

    best = left.groupBy("part", "turn").cogroup(right.groupBy("part", "turn")).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
