"""The change history of snapshotted rows: one row per version, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.loads.tables import OFFER_BUCKETS, in_buckets
from growthlens.streaming.incremental import next_batch, read_result, update_partitions


def versions(snapshots: DataFrame, key: str = "offer_id", order: str = "snapshot_at") -> DataFrame:
    """Runs of equal consecutive snapshots of each ``key``.

    Columns: key, version (from 1), valid_from, valid_to (NULL for the last
    version), the other columns, and seen_at, the times of the version's
    snapshots.  Where snapshots of one time differ, the greatest row counts.
    """
    state = [c for c in snapshots.columns if c not in (key, order)]
    in_order = Window.partitionBy(key).orderBy(order)
    rows = (snapshots.groupBy(key, order).agg(F.max(F.struct(*state)).alias("state"))
            .withColumn("before", F.lag("state").over(in_order)))
    changed = F.when(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")), 1).otherwise(0)
    runs = (rows.withColumn("version", F.sum(changed).over(in_order)).groupBy(key, "version")
            .agg(F.min(order).alias("valid_from"), F.min("state").alias("state"), F.collect_list(order).alias("seen_at")))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return (runs.withColumn("valid_to", following)
            .select(key, "version", "valid_from", "valid_to", *[F.col("state")[c].alias(c) for c in state], "seen_at"))


def merge_versions(stored: DataFrame, snapshots: DataFrame, key: str = "offer_id", order: str = "snapshot_at") -> DataFrame:
    """The history that ``stored`` versions and new ``snapshots`` give together.

    The stored times say when each version was seen, so a late snapshot can
    split a version, and one that was merged before changes nothing.  Only keys
    with new snapshots are worked out again.
    """
    new = snapshots.select(key).distinct()
    seen = (stored.join(new, key, "left_semi").withColumn(order, F.explode("seen_at")).select(*snapshots.columns))
    changed = versions(seen.unionByName(snapshots), key, order)
    return changed.unionByName(stored.join(new, key, "left_anti").select(*changed.columns))


def offer_version_history(snapshots: DataFrame, table_dir: str, buckets: int = OFFER_BUCKETS) -> DataFrame:
    """Merge offer snapshots into the stored version history and return its new state.

    The history lies in hash buckets of the offer id, and a run rewrites those of
    its own offers only, so a run that stopped halfway leaves it as it was.
    """
    spark, rows = snapshots.sparkSession, in_buckets(snapshots, "offer_id", buckets)
    schema = in_buckets(versions(snapshots), "offer_id", buckets).schema

    def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
        return in_buckets(merge_versions(stored.drop("bucket"), new.drop("bucket")), "offer_id", buckets)

    update_partitions(rows, next_batch(spark, table_dir), table_dir, "bucket", merged, schema)
    return read_result(spark, table_dir, schema, "bucket").drop("seen_at", "bucket")
