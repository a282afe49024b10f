"""Packing vectors into blocks, so that numpy works on matrices and Spark moves few rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.batches import small_batches

BLOCK = "ids binary, dimensions int, vectors binary"


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (array of double) of the rows that take part in searches.

    Left out are rows with a null id, and vectors that are null, empty or hold
    null or non-finite components.  Rows that repeat an id count once, with the
    smallest of their vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (embeddings.select("vec_id", vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, embedding) as blocks of at most ``size`` vectors with one number of dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(dimensions: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(dimensions))
            return pa.RecordBatch.from_pydict({
                "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                "dimensions": pa.array([dimensions], pa.int32()),
                "vectors": pa.array([np.stack(vectors).tobytes()], pa.binary())})

        for frame in small_batches(batches):
            for i, v in zip(frame["vec_id"], frame["embedding"]):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == size:
                    yield block(len(v))
        yield from [block(d) for d in list(waiting)]

    return rows.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(run, BLOCK)


def unpacked(ids: bytes, dimensions: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix (a row for each vector) of a block."""
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, dimensions)
