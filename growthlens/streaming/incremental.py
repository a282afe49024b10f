"""Report tables that Structured Streaming keeps current, safe against a stop at any moment.

A result table is split into partitions, such as months, and a micro-batch
changes only those it touches.  Every partition has two slots.  A batch writes
its new version of a partition into the slot that is not in use and then commits
its number; readers take, of each partition, the newest version that was
committed.  So the version in use is never changed.  A batch that stopped halfway
is repeated by Spark and starts from the same versions again; one that was
committed before the stop is skipped.  A result folder belongs to one checkpoint
folder, whose batch numbers it holds.

``merge_partitions`` merges a batch's rows with the stored ones, for values that
replace each other (a running count from Spark's state store) or can be combined
(an earliest time, a change of a count).  ``update_partitions`` does so by any
function.  Both read and write the touched partitions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _last_commit(spark: SparkSession, result_dir: str) -> tuple[int, int]:
    """The greatest committed batch and where it is noted; -1 and 1 before the first."""
    try:
        row = (spark.read.schema("batch long, place int").json(f"{result_dir}/committed/*")
               .orderBy(F.desc("batch")).first())
    except AnalysisException:  # nothing committed yet: the folder does not exist
        row = None
    return (row["batch"], row["place"]) if row else (-1, 1)


def _commit(spark: SparkSession, result_dir: str, batch_id: int, place: int) -> None:
    note = spark.range(1, numPartitions=1).select(F.lit(batch_id).alias("batch"), F.lit(place).alias("place"))
    note.write.mode("overwrite").json(f"{result_dir}/committed/{place}")


def _versions(spark: SparkSession, result_dir: str, schema: T.StructType, last: int) -> DataFrame:
    """The stored rows of all versions up to batch ``last``, with their ``batch`` and ``slot``."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("slot", T.IntegerType())])
    if last < 0:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(f"{result_dir}/rows").where(F.col("batch") <= last)


def _is_one_of(column: Column, values: list) -> Column:
    named = column.isin([v for v in values if v is not None])
    return named | column.isNull() if None in values else named


def read_result(spark: SparkSession, result_dir: str, schema: str | T.StructType, part_col: str) -> DataFrame:
    """The committed result table; ``schema`` names its columns."""
    kinds = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _versions(spark, result_dir, kinds, _last_commit(spark, result_dir)[0])
    # One row per partition, whatever the number of rows.
    newest = rows.groupBy(F.col(part_col).alias("_part")).agg(F.max("batch").alias("_batch"))
    same = F.col(part_col).eqNullSafe(F.col("_part")) & (F.col("batch") == F.col("_batch"))
    return rows.join(F.broadcast(newest), same, "left_semi").select(kinds.names)


def _publish(rows: DataFrame, in_first_slot: Column, batch_id: int, place: int, result_dir: str, part_col: str) -> None:
    """Write ``rows`` as new versions of their partitions, each into its unused slot, and commit."""
    placed = rows.select(*rows.columns, F.lit(batch_id).cast("bigint").alias("batch"),
                         F.when(in_first_slot, 1).otherwise(0).alias("slot"))
    # Small partitions are written by one task, and large ones by several.
    (placed.hint("rebalance", part_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", part_col)
     .parquet(f"{result_dir}/rows"))
    _commit(rows.sparkSession, result_dir, batch_id, place)


def update_partitions(updates: DataFrame, batch_id: int, result_dir: str, part_col: str,
                      combine: Callable[[DataFrame, DataFrame], DataFrame], schema: T.StructType | None = None) -> None:
    """Replace the partitions that ``updates`` touch by what ``combine`` makes of their stored rows and the updates.

    ``schema`` is that of the stored rows, if it differs from that of ``updates``.
    """
    spark = updates.sparkSession
    last, place = _last_commit(spark, result_dir)
    if batch_id <= last:
        return
    updates = updates.persist()  # the batch is read by several jobs below
    # A batch touches a few of the table's partitions: months, experiments or hash buckets.
    parts = [row[0] for row in updates.select(part_col).distinct().collect()]
    if parts:
        part = F.col(part_col)
        stored = _versions(spark, result_dir, schema or updates.schema, last).where(_is_one_of(part, parts))
        # The slots in use are looked up once, so that the merge opens no other file.
        found = stored.groupBy(part, "slot").agg(F.max("batch")).collect() if last >= 0 else []
        slots = {row[0]: row[1] for row in sorted(found, key=lambda row: row[2])}
        first, second = (_is_one_of(part, [p for p, slot in slots.items() if slot == n]) for n in (0, 1))
        in_use = stored.where(((F.col("slot") == 0) & first) | ((F.col("slot") == 1) & second))
        # Two notes of the last commit take turns, so one stands while the next is written.
        _publish(combine(in_use.drop("batch", "slot"), updates), first, batch_id, 1 - place, result_dir, part_col)
    updates.unpersist()


def merge_partitions(updates: DataFrame, batch_id: int, result_dir: str, part_col: str, keys: list[str],
                     merge: dict[str, Callable[[Column], Column]] | None = None) -> None:
    """Merge a batch's ``updates`` into the result partitions they touch.

    With ``merge`` unset, an update row replaces the stored row of its key.
    Otherwise each listed column is combined with the stored value by its
    aggregate, e.g. ``{"first_at": F.min}``.
    """

    def replaced(current: DataFrame, new: DataFrame) -> DataFrame:
        # NULL is a key value of its own here, so keys compare null-safely.
        same_key = reduce(lambda a, b: a & b, [current[k].eqNullSafe(new[k]) for k in keys])
        return current.join(new, same_key, "left_anti").select(new.columns).unionByName(new)

    def combined(current: DataFrame, new: DataFrame) -> DataFrame:
        return (current.unionByName(new).groupBy(*keys)
                .agg(*[fn(F.col(c)).alias(c) for c, fn in merge.items()]).select(new.columns))

    update_partitions(updates, batch_id, result_dir, part_col, combined if merge else replaced)


def stored_versions(spark: SparkSession, result_dir: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a result table, those of replaced versions included."""
    return _versions(spark, result_dir, schema, _last_commit(spark, result_dir)[0]).select(schema.names)


def next_batch(spark: SparkSession, result_dir: str) -> int:
    """The number after the last committed one, for jobs that are not streams."""
    return _last_commit(spark, result_dir)[0] + 1


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for a batch's own jobs.

    Spark switches it off in the session of a stream that keeps state.  Without
    it, each merge of a few rows runs one task, and writes one file to each result
    partition, for every partition of the stream's state.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_batch_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str,
                       output_mode: str = "append", available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` run on every micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        with _adaptive(batch.sparkSession):
            handle(batch, batch_id)

    writer = (stream.writeStream.foreachBatch(merge).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
