"""Streaming versions of the daily counters and of the first listing view.

Each ``*_stream`` function takes a streaming DataFrame of raw rows (for
example ``spark.readStream.schema(...).parquet(landing)``), the result table
folder and the checkpoint folder, and returns the started ``StreamingQuery``.
``read_report`` reads the result table.  It always equals the batch report over
every row the stream has delivered so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from growthlens.functions.columns import ts_lit
from growthlens.operators.conversion import LISTING_PAGE
from growthlens.streaming.incremental import merge_partitions, read_result, start_batch_stream, stored_versions

# Columns of the result tables.  Each is partitioned by its last one.
RESULT_SCHEMAS = {
    "email_events_daily": "event_date date, campaign_id bigint, event_name string, events bigint, event_month date",
    "entry_typing_counts": "typed_date date, value string, events bigint, visitors bigint, typed_month date",
    "experiment_monitor": ("variation_id string, decided_date date, visitors bigint, first_time_visitors bigint, "
                           "experiment_id string"),
    "first_listing_view": "customer_id string, first_view_at timestamp_ntz, bucket int",
}

# Each visitor's earliest decisions so far, by the week in which they were made.
FIRST_DECISIONS = ("experiment_id string, visitor_id string, "
                   "first struct<decided_at: timestamp_ntz, variation_id: string>, week date")

# Customer-id hash buckets of the first-view table; a batch rewrites only the
# buckets of the customers it saw.
FIRST_VIEW_BUCKETS = 16


def read_report(spark: SparkSession, name: str, result_dir: str) -> DataFrame:
    """The result table of one of ``RESULT_SCHEMAS``."""
    schema = RESULT_SCHEMAS[name]
    return read_result(spark, result_dir, schema, schema.split()[-2])


def email_events_daily_stream(events: DataFrame, result_dir: str, checkpoint_dir: str,
                              lateness: str = "14 days", **trigger) -> StreamingQuery:
    """Daily email event counts per campaign and event type, counting each event id once.

    Spark's state store does the work: a watermark ``lateness`` behind the
    newest ``created_at`` bounds the de-duplication state, each distinct
    (event id, date, campaign, event name) passes once, and a running count
    per (date, campaign, event name) is kept in update mode.  Every batch
    replaces the counts it changed in the result table, partitioned by
    month (``event_month``) so that a batch of late events rewrites a few
    small partitions; the counts are absolute, so a replayed batch writes
    the same rows.  Events arriving more than ``lateness`` after ``created_at`` may
    be dropped as late.
    """
    keys = ["event_date", "campaign_id", "event_name"]
    # Watermarks need a zoned timestamp; the shift from the wall-clock value
    # is the same for every row, so the lateness arithmetic is unchanged.
    counts = (events.select("event_id", "campaign_id", "event_name", F.to_date("created_at").alias("event_date"),
                            F.col("created_at").cast("timestamp").alias("_event_time"))
              .withWatermark("_event_time", lateness)
              .dropDuplicatesWithinWatermark(["event_id", *keys])
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("events")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*keys, "events", F.trunc("event_date", "month").alias("event_month"))
        merge_partitions(rows, batch_id, result_dir, "event_month", keys)

    return start_batch_stream(counts, handle, checkpoint_dir, output_mode="update", **trigger)


def entry_typing_counts_stream(typing: DataFrame, result_dir: str, checkpoint_dir: str,
                               lateness: str = "14 days", **trigger) -> StreamingQuery:
    """Daily address-box events and visitors per entry-page tag (NULL is a tag of its own).

    Each event id and each visitor passes once per date and tag, and running
    counts are kept, as in ``email_events_daily_stream``.  Rows arriving more
    than ``lateness`` after ``typed_at`` may be dropped as late.
    """
    keys = ["typed_date", "value"]
    seen = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id"))
                     for kind, c in (("event", "event_id"), ("visitor", "anonymous_id"))])

    def number(kind: str) -> F.Column:
        return F.count(F.when(F.col("seen.kind") == kind, F.col("seen.id")))

    counts = (typing.select(F.to_date("typed_at").alias("typed_date"), "value",
                            F.col("typed_at").cast("timestamp").alias("_event_time"), F.explode(seen).alias("seen"))
              .withWatermark("_event_time", lateness)
              .dropDuplicatesWithinWatermark([*keys, "seen"])
              .groupBy(*keys).agg(number("event").alias("events"), number("visitor").alias("visitors")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("typed_month", F.trunc("typed_date", "month"))
        merge_partitions(rows, batch_id, result_dir, "typed_month", keys)

    return start_batch_stream(counts, handle, checkpoint_dir, output_mode="update", **trigger)


def experiment_monitor_stream(decisions: DataFrame, result_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Live assignment counts per experiment variation and day.

    A visitor is first-time on the date and variation of its earliest decision
    in the experiment (ties: smallest variation id as text).  Spark's state store
    holds the earliest decision of each visitor and the variations and days seen.
    The earliest decisions are also written to a table by week, as the state
    store gives only their new values: when a late decision moves a visitor, it
    is taken off the day and variation that this table names.
    """
    visitor, counts = ["experiment_id", "visitor_id"], ["visitors", "first_time_visitors"]
    firsts_dir, firsts_schema = f"{result_dir}/firsts", T.StructType.fromDDL(FIRST_DECISIONS)
    decision = F.struct("decided_at", "variation_id").alias("decision")
    arrived = decisions.select(*visitor, decision, F.lit(1).cast("bigint").alias("decisions"), F.lit("arrived").alias("kind"))
    known = (decisions.groupBy(*visitor).agg(F.min(decision).alias("decision"), F.count(F.lit(1)).alias("decisions"))
             .withColumn("kind", F.lit("known")))
    visits = (decisions.select(*visitor, "variation_id", F.to_date("decided_at").cast("timestamp_ntz").alias("decided_at"))
              .dropDuplicates()
              .select(*visitor, decision, F.lit(1).cast("bigint").alias("decisions"), F.lit("visit").alias("kind")))

    def changes(rows: DataFrame, column: str, visitors: int, first_time_visitors: int) -> DataFrame:
        return rows.select(f"{column}.variation_id", F.to_date(f"{column}.decided_at").alias("decided_date"),
                           F.lit(visitors).cast("bigint").alias("visitors"),
                           F.lit(first_time_visitors).cast("bigint").alias("first_time_visitors"), "experiment_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()

        def of(kind: str, value: str) -> F.Column:
            return F.when(F.col("kind") == kind, F.col(value))

        # Visitors whose earliest decision came with this batch: new ones, and those that a late decision may move.
        firsts = (batch.where(F.col("kind") != "visit").groupBy(*visitor)
                  .agg(F.min(of("known", "decision")).alias("first"), F.min(of("arrived", "decision")).alias("arrived"),
                       (F.sum(of("known", "decisions")) > F.sum(of("arrived", "decisions"))).alias("returns"))
                  .where(F.col("first") == F.col("arrived"))
                  .select(*visitor, "first", "returns", F.trunc("first.decided_at", "week").alias("week")).persist())
        updates = changes(batch.where(F.col("kind") == "visit"), "decision", 1, 0).unionByName(changes(firsts, "first", 0, 1))
        returning = firsts.where("returns")
        since = returning.agg(F.min("week")).first()[0]
        if since is not None:
            # What was the earliest decision before can't lie before the one that is it now.
            former = (stored_versions(spark, firsts_dir, firsts_schema).where(F.col("week") >= F.lit(since))
                      .join(returning.select(*visitor), visitor, "left_semi")
                      .groupBy(*visitor).agg(F.min("first").alias("first")))
            updates = updates.unionByName(changes(former, "first", 0, -1))
        updates = (updates.groupBy("variation_id", "decided_date", "experiment_id").agg(*[F.sum(c).alias(c) for c in counts])
                   .select("variation_id", "decided_date", *counts, "experiment_id"))
        merge_partitions(updates, batch_id, result_dir, "experiment_id", ["experiment_id", "variation_id", "decided_date"],
                         merge={c: F.sum for c in counts})
        # Written last: a batch that stops before this is repeated, and still finds the former values.
        merge_partitions(firsts.select(firsts_schema.names), batch_id, firsts_dir, "week", ["week", *visitor], merge={"first": F.min})
        firsts.unpersist()
        batch.unpersist()

    return start_batch_stream(known.unionByName(arrived).unionByName(visits), handle, checkpoint_dir, output_mode="update", **trigger)


def first_deliveries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The earliest copy of each event in a task's part of one micro-batch."""
    parts = list(frames)
    if parts:
        yield pd.concat(parts, ignore_index=True).sort_values("received_at", kind="stable").drop_duplicates("event_id")


def first_listing_view_stream(page_views: DataFrame, app_users: DataFrame, web_accounts: DataFrame, start,
                              result_dir: str, checkpoint_dir: str,
                              dedup_lateness: str = "30 days", **trigger) -> StreamingQuery:
    """Per customer, the earliest listing view after ``start``, joining each batch to the account tables.

    The feeds are resolved with the same rules as the batch unification; the
    account tables are static and joined to every micro-batch.  The result
    is a per-customer table in hash buckets: a batch takes each customer's
    earliest view in the batch and merges it into the stored buckets by
    minimum, so a late row with an earlier view replaces the stored value
    and a replayed batch changes nothing.
    """
    # The first delivery of an event id is the view of record.  Copies in one
    # batch may lie in any order; those in later batches arrive later and are
    # dropped within the lateness bound (state expires with the watermark).
    # Watermarks need a zoned timestamp; a fixed zone shift does not change
    # the lateness arithmetic.
    page_views = page_views.select("event_id", "feed", "user_ref", "page_name", "viewed_at", "received_at")
    page_views = (page_views.repartition("event_id").mapInPandas(first_deliveries, page_views.schema)
                  .withColumn("_arrival", F.col("received_at").cast("timestamp"))
                  .withWatermark("_arrival", dedup_lateness)
                  .dropDuplicatesWithinWatermark(["event_id"]))
    kept = page_views.where(
        (F.col("viewed_at") > ts_lit(start))
        & (F.col("feed").isin("ios", "android")
           | ((F.col("feed") == "web_legacy") & (F.col("page_name") == LISTING_PAGE))
           | ((F.col("feed") == "web") & (F.col("page_name") == LISTING_PAGE)
              & F.lower(F.col("user_ref")).contains("customer"))))
    views = kept.select("feed", "user_ref", "viewed_at")
    accounts = app_users.select("app_user_id", F.col("customer_id").cast("string").alias("customer_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each feed reads these rows, so they are kept: the stream's own steps and its state run once a batch.
        seen = batch.groupBy("feed", "user_ref").agg(F.min("viewed_at").alias("viewed_at")).persist()
        mobile = (seen.where(F.col("feed").isin("ios", "android"))
                  .select(F.col("user_ref").try_cast("bigint").alias("app_user_id"), "viewed_at")
                  .join(accounts, "app_user_id").select("customer_id", "viewed_at"))
        legacy = (seen.where(F.col("feed") == "web_legacy")
                  .select(F.col("user_ref").try_cast("bigint").alias("web_user_id"), "viewed_at")
                  .join(web_accounts.where(F.col("app_user_id").isNotNull()).select("web_user_id", "app_user_id"),
                        "web_user_id")
                  .join(accounts, "app_user_id").select("customer_id", "viewed_at"))
        web = (seen.where(F.col("feed") == "web")
               .select(F.substring(F.col("user_ref"), 10, 1 << 30).alias("customer_id"), "viewed_at"))
        firsts = (mobile.unionByName(legacy).unionByName(web)
                  .groupBy("customer_id").agg(F.min("viewed_at").alias("first_view_at"))
                  .withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(FIRST_VIEW_BUCKETS)).cast("int")))
        merge_partitions(firsts, batch_id, result_dir, "bucket", ["bucket", "customer_id"],
                         merge={"first_view_at": F.min})
        seen.unpersist()

    return start_batch_stream(views, handle, checkpoint_dir, **trigger)
