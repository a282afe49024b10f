"""Writing result and side tables.

Tables are Parquet folders written with overwrite semantics, so rerunning a
job replaces its output instead of appending to it.  Partitioned writes use
dynamic partition overwrite: only partitions present in the new data are
replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                dynamic_overwrite: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and return the written table, read back.

    Reading the written files back cuts the lineage, so later steps do not
    recompute the job.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


__all__ = ["write_table"]
