"""Running a Python function over the rows of a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from growthlens.session import shared_dir

# Texts vary from a word to megabytes, so batches are cut by bytes, not by rows.
BATCH_BYTES = 2 << 20


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into pandas frames of about ``limit`` bytes (one row at least)."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, rows * limit // max(batch.nbytes, 1)) if rows else 1
        for start in range(0, rows, step):
            yield batch.slice(start, step).to_pandas()


def map_batches(df: DataFrame, make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Apply the function that ``make`` returns to small frames of ``df``.

    ``make`` runs once per task, so it can set up vocabularies or models there.
    The function returns a frame with the columns of ``schema``.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for frame in small_batches(batches):
            out = function(frame)
            if len(out):
                yield pa.RecordBatch.from_pandas(out, schema=target, preserve_index=False)

    return df.mapInArrow(run, schema)


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_text(spark: SparkSession, path: str):
    """Read a small file through Spark, so any store works, and broadcast its bytes."""
    return spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path).first()["content"]))
