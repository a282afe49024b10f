"""Approximate nearest neighbours by cross-polytope hashing.

Each hash table turns unit vectors by its own pseudo-rotation, three rounds of
random signs and a fast Hadamard transform, and assigns each to the signed axis
it is closest to.  A query looks not only at its own axis but at the next
closest ones too.  What shares an axis with it in any table is a candidate, and
candidates are ranked by their exact distance on the original vectors.

Large buckets are split into parts of bounded size, which tasks search apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens.llm.batches import keep, map_batches
from growthlens.llm.vectors import usable

TABLES = 12
PROBES = 6
# Vectors that a query should meet in each table, at least; small tables probe more axes for it.
FEWEST_MET = 64
BUCKET_PART = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; their length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The closest signed axes of each turned vector, closest first; axis i + width is the negative of i."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    # Scaled first, so that squares of very long or short vectors stay finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    random = np.random.default_rng([table, width])
    for _ in range(3):
        turned = hadamard(turned * random.choice([-1.0, 1.0], width))
    both = np.concatenate([turned, -turned], axis=1)
    probes = min(probes, 2 * width)
    near = np.argpartition(-both, probes - 1, axis=1)[:, :probes]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(both, near, axis=1), axis=1), axis=1)


def hashed(rows: DataFrame, probes: int) -> DataFrame:
    """Rows (vec_id, embedding) with a list ``buckets`` of their ``probes`` closest axes in every table.

    A bucket's number holds the vectors' number of dimensions, the table and the axis.
    """
    def make():
        def assign(frame: pd.DataFrame) -> pd.DataFrame:
            parts = []
            for dimensions, part in frame.groupby(frame["embedding"].map(len)):
                vectors = np.stack(part["embedding"].to_list())
                buckets = [((dimensions * TABLES + t) << 32) + nearest_axes(vectors, t, probes) for t in range(TABLES)]
                parts.append(part.assign(buckets=list(np.concatenate(buckets, axis=1))))
            return pd.concat(parts)
        return assign

    return map_batches(rows, make, "vec_id bigint, embedding array<double>, buckets array<bigint>")


def nearest_in_part(k: int):
    """The function that ranks the members of one part of a bucket for each query that looks there."""
    def search(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(queries):
            ids, vectors = members["vec_id"].to_numpy(), np.stack(members["embedding"].to_list())
            for query_id, query in zip(queries["vec_id"], queries["embedding"]):
                away = vectors - query
                with np.errstate(over="ignore"):
                    distance = np.sqrt(np.einsum("ij,ij->i", away, away))
                other = np.flatnonzero(ids != query_id)
                if len(other) > 4 * k:
                    other = other[distance[other] <= np.partition(distance[other], k - 1)[k - 1]]
                best = other[np.lexsort((ids[other], distance[other]))[:k]]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest(embeddings: DataFrame, is_query, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of the k nearest vectors found.

    ``is_query`` is a condition on vec_id.  The candidates of a query are all
    other vectors with as many dimensions; ties go to the smaller vec_id.  Zero
    vectors and rows without a usable vector take no part (see
    ``vectors.usable``).
    """
    rows = keep(usable(embeddings).where(F.exists("embedding", lambda x: x != 0))
                .select(F.col("vec_id").cast("bigint"), "embedding"))
    width = rows.agg(F.max(F.size("embedding")), F.count("*")).first()
    axes = 2 << max(0, (width[0] or 1) - 1).bit_length()
    probes = max(PROBES, -(-axes * FEWEST_MET // max(width[1], 1)))
    table = keep(hashed(rows, 1)).select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
    # There are as many buckets as tables and axes, whatever the number of vectors.
    parts = table.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_PART).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    members = table.join(F.broadcast(parts), "bucket").select("vec_id", "embedding", "bucket", part.alias("part"))
    probing = hashed(rows.where(is_query), probes).select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
    probing = (probing.join(F.broadcast(parts), "bucket")
               .select("vec_id", "embedding", "bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")))
    found = (members.groupBy("bucket", "part").cogroup(probing.groupBy("bucket", "part"))
             .applyInPandas(nearest_in_part(k), "query_id bigint, vec_id bigint, score double"))
    pairs = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
