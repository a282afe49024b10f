"""Exact search for the highest inner products, by columnar branch and bound.

A block of candidates is laid out by dimension.  Scores grow one group of
dimensions at a time.  By Cauchy and Schwarz, what the remaining dimensions can
still add is at most the product of the remaining lengths; candidates that
cannot reach the k-th best score any more are dropped, and the others move
together, so that later dimensions touch fewer of them.  A query's k-th best
score so far goes with it from block to block, as no candidate below it can win.

Query and candidate blocks meet in the cells of a grid.  Cells take about as
many bytes of either side, which keeps the number of copies smallest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens.llm.batches import keep, map_batches
from growthlens.llm.vectors import packed, unpacked, usable

SCALE = 256
DIMENSIONS_AT_A_TIME = 16
QUERIES_IN_A_BLOCK = 512
CANDIDATES_IN_A_BLOCK = 2048
# Bytes of queries, and of candidates, that one cell of the grid takes.
CELL_BYTES = 256 << 20
LONGS = np.iinfo(np.int64)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component: as doubles where their products stay exact, else as Python integers."""
    with np.errstate(over="ignore"):
        scaled = np.floor(np.clip(SCALE * vectors, -1.7e308, 1.7e308))
    largest = np.abs(scaled).max(initial=0)
    return scaled if largest ** 2 * vectors.shape[1] < 2 ** 53 and largest < 2 ** 26 else np.vectorize(int, otypes=[object])(scaled)


def remaining_lengths(columns: np.ndarray) -> list[np.ndarray]:
    """Length of what is left of each vector from each group of dimensions on, and 0 after the last."""
    with np.errstate(over="ignore"):
        squares = np.square(columns.astype(float))
    return [np.sqrt(squares[d:].sum(axis=0)) for d in range(0, len(columns), DIMENSIONS_AT_A_TIME)] + [np.zeros(columns.shape[1])]


def search_block(query: np.ndarray, own_id: int, ids: np.ndarray, columns: np.ndarray,
                 lengths: list[np.ndarray], k: int, goal: float = -np.inf) -> tuple[np.ndarray, np.ndarray, float]:
    """The ids and scores of the k best candidates of a block, ties to the smaller id, and the goal for the next block.

    Candidates that cannot reach ``goal`` are left out.
    """
    alive = np.flatnonzero(ids != own_id)
    rest = remaining_lengths(query[:, None])
    scores = np.zeros(len(alive), query.dtype)
    for step, d in enumerate(range(0, len(query), DIMENSIONS_AT_A_TIME)):
        part = slice(d, d + DIMENSIONS_AT_A_TIME)
        scores = scores + query[part] @ (columns[part] if len(alive) == columns.shape[1] else columns[part][:, alive])
        if query.dtype != object:  # numbers beyond doubles have no bounds in doubles
            bound = rest[step + 1][0] * lengths[step + 1][alive] * (1 + 1e-9) + 1e-3
            if len(alive) >= k:
                # k candidates are sure to reach the k-th highest of the lower bounds.
                goal = max(goal, np.partition(scores - bound, len(alive) - k)[len(alive) - k])
            left = scores + bound >= goal
            alive, scores = alive[left], scores[left]
    best = np.lexsort((ids[alive], -scores))[:k] if scores.dtype != object else np.array(
        sorted(range(len(alive)), key=lambda i: (-scores[i], ids[alive[i]]))[:k], int)
    return ids[alive[best]], np.array([min(max(int(s), LONGS.min), LONGS.max) for s in scores[best]], np.int64), goal


def grid(query_bytes: int, candidate_bytes: int, tasks: int) -> tuple[int, int]:
    """Rows (for queries) and columns (for candidates) of the grid: a cell for each task at least."""
    cells = max(tasks, query_bytes * candidate_bytes // CELL_BYTES ** 2)
    rows = max(1, round(math.sqrt(cells * query_bytes / max(candidate_bytes, 1))))
    return rows, -(-cells // rows)


def top_k(embeddings: DataFrame, is_query, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k highest inner products.

    ``is_query`` is a condition on vec_id.  Components count as whole 256ths,
    rounded down.  The candidates of a query are all other vectors with as many
    dimensions; ties go to the smaller vec_id.  Rows without a usable vector
    take no part (see ``vectors.usable``).  Scores beyond a long are its limit.
    """
    rows = keep(usable(embeddings))
    queries = rows.where(is_query)
    # One task for each block to fill, however many queries there are.
    queries = keep(packed(queries.repartition(1 + queries.count() // QUERIES_IN_A_BLOCK), QUERIES_IN_A_BLOCK))
    candidates = keep(packed(rows, CANDIDATES_IN_A_BLOCK))
    # The stated queries meet all rows block by block: few rows, each a matrix.
    sizes = [blocks.agg(F.sum(F.octet_length("vectors").cast("bigint"))).first()[0] or 0 for blocks in (queries, candidates)]
    rows_of_cells, columns_of_cells = grid(*sizes, int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(blocks: DataFrame, own: str, places: int, other: str, copies: int) -> DataFrame:
        """``blocks`` in one of ``places`` along their side of the grid, with a copy for each place along the other."""
        return (blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    candidates = dealt(candidates, "column", columns_of_cells, "row", rows_of_cells)
    queries = (dealt(queries, "row", rows_of_cells, "column", columns_of_cells)
               .withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}))
    pairs = candidates.join(queries, ["dimensions", "row", "column"]).select("ids", "dimensions", "vectors", "query_ids", "queries")

    def make():
        goals: dict[int, float] = {}

        def search(frame: pd.DataFrame) -> pd.DataFrame:
            found = []
            for row in frame.itertuples():
                ids, vectors = unpacked(row.ids, row.dimensions, row.vectors)
                query_ids, query_vectors = unpacked(row.query_ids, row.dimensions, row.queries)
                both = whole_numbers(np.concatenate([query_vectors, vectors]))
                columns = np.ascontiguousarray(both[len(query_ids):].T)
                lengths = remaining_lengths(columns)
                for own_id, query in zip(query_ids, both):
                    best, scores, goals[own_id] = search_block(query, own_id, ids, columns, lengths, k, goals.get(own_id, -np.inf))
                    found.append(pd.DataFrame({"query_id": own_id, "vec_id": best, "score": scores}))
            return pd.concat(found)
        return search

    found = map_batches(pairs, make, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
