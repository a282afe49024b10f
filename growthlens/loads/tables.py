"""Loads: validation, quarantine, de-duplication, idempotent writes."""

from __future__ import annotations

from datetime import datetime, timedelta

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import micros_between
from growthlens.sources.dedup import first_arrival, latest_snapshot
from growthlens.streaming.incremental import next_batch, read_result, update_partitions

EMAIL_EVENT_NAMES = ("emailSend", "emailOpen", "emailClick", "emailBounce", "emailUnSubscribe")
VIEW_FEEDS = ("ios", "android", "web_legacy", "web")

# Hash buckets of the tables that offers are merged into; use more where a bucket outgrows a few gigabytes.
OFFER_BUCKETS = 16

# Rows per output file bound the file size of the clean tables.
MAX_RECORDS_PER_FILE = 5_000_000


def _reason(checks: Sequence[tuple[F.Column, str]]) -> F.Column:
    """The first failing check's label, NULL when the row passes every check."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def _write_partitioned(df: DataFrame, path: str, part_col: str) -> None:
    # Rebalance on the partition column: with adaptive execution on, a busy
    # day is split into tasks of about the advisory partition size and quiet
    # days are packed into shared tasks, so each day gets files of a useful
    # size however the volume is spread over days.
    (df.hint("rebalance", part_col).sortWithinPartitions(part_col)
     .write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(part_col)
     .parquet(path))


def email_event_fault() -> F.Column:
    """What is wrong with a raw email event, NULL if nothing is."""
    return _reason([
        (F.col("event_id").isNull(), "missing event_id"),
        (F.col("message_id").isNull(), "missing message_id"),
        (F.col("email").isNull(), "missing email"),
        (F.col("event_name").isNull(), "missing event_name"),
        (F.col("created_at").isNull(), "missing created_at"),
        (~F.col("event_name").isin(list(EMAIL_EVENT_NAMES)), "unknown event_name"),
    ])


def valid_email_events(events: DataFrame, *more: str) -> DataFrame:
    """event_id, message_id, email, event_name, created_at and ``more`` of the rows that the clean email event table holds."""
    return first_arrival(events.where(email_event_fault().isNull()), "event_id", "received_at",
                         ["event_id", "message_id", "email", "event_name", "created_at", *more])


def email_events_load(events: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Clean email event table: valid rows, one per event_id (earliest arrival), plus event_date.

    Invalid rows (a required field missing or an unknown event name) are
    written to ``quarantine_dir`` with a ``reason`` and left out.
    """
    tagged = events.withColumn("reason", email_event_fault())
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_dir)
    clean = first_arrival(tagged.where(F.col("reason").isNull()).drop("reason"), "event_id", "received_at")
    clean = clean.withColumn("event_date", F.to_date("created_at"))
    _write_partitioned(clean, table_dir, "event_date")
    spark = events.sparkSession
    return spark.read.parquet(table_dir).select(*events.columns, "event_date")


def seller_inputs_load(inputs: DataFrame, markets: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Clean input table keyed by input_id, with ``market_known`` and ``created_date``.

    Rows with a NULL input_id or created_at, and every copy of an input_id
    that occurs more than once, go to the quarantine with a reason.
    """
    counts = (inputs.where(F.col("input_id").isNotNull()).groupBy("input_id")
              .agg(F.count(F.lit(1)).alias("_copies")))
    tagged = inputs.join(counts, "input_id", "left").withColumn("reason", _reason([
        (F.col("input_id").isNull(), "missing input_id"),
        (F.col("created_at").isNull(), "missing created_at"),
        (F.col("_copies") > 1, "repeated input_id"),
    ])).drop("_copies")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_dir)
    # The market list has one row per market, a bound independent of data volume.
    known = markets.select("market_code").distinct().withColumn("market_known", F.lit(True))
    clean = (tagged.where(F.col("reason").isNull()).drop("reason")
             .join(F.broadcast(known), "market_code", "left")
             .withColumn("market_known", F.coalesce(F.col("market_known"), F.lit(False)))
             .withColumn("created_date", F.to_date("created_at")))
    _write_partitioned(clean, table_dir, "created_date")
    return inputs.sparkSession.read.parquet(table_dir).select(*inputs.columns, "market_known", "created_date")


def upsert_latest_snapshots(current: DataFrame | None, snapshots: DataFrame, key: str = "offer_id",
                            order: str = "snapshot_at") -> DataFrame:
    """Merge snapshots into a current-state table: per key, the greatest ``order`` wins.

    The choice is deterministic (ties fall to the full row), so merging the
    same snapshots again, or in another order or batching, gives the same
    table; an older snapshot never replaces a newer one.
    """
    merged = snapshots if current is None else current.unionByName(snapshots)
    return latest_snapshot(merged, key, order)


def in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """``rows`` with the hash bucket of their ``key``, by which a stored table is partitioned."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def buyer_offers_latest_upsert(snapshots: DataFrame, table_dir: str, buckets: int = OFFER_BUCKETS) -> DataFrame:
    """Merge offer snapshots into the stored current-state table and return it.

    The table lies in hash buckets of the offer id.  A run rewrites only the
    buckets of its own offers, beside the versions in use, and commits them once
    they are complete; each bucket keeps two versions at most.  A run that
    stopped halfway is repeated on the state before it.
    """
    spark, rows = snapshots.sparkSession, in_buckets(snapshots, "offer_id", buckets)
    update_partitions(rows, next_batch(spark, table_dir), table_dir, "bucket", upsert_latest_snapshots)
    return read_result(spark, table_dir, rows.schema, "bucket").select(*snapshots.columns)


def read_progress(spark: SparkSession, progress_dir: str) -> str | None:
    """The value committed last, as text; None before the first commit.

    Each commit adds a file, so an interrupted one leaves the earlier ones.
    """
    try:
        row = spark.read.schema("step long, value string").json(progress_dir).orderBy(F.desc("step")).first()
    except AnalysisException:  # nothing committed yet: the folder does not exist
        return None
    return row["value"] if row else None


def commit_progress(spark: SparkSession, progress_dir: str, value: object) -> None:
    try:
        step = spark.read.schema("step long, value string").json(progress_dir).agg(F.max("step")).first()[0] or 0
    except AnalysisException:
        step = 0
    row = spark.createDataFrame([(step + 1, str(value))], "step long, value string")
    row.coalesce(1).write.mode("append").json(progress_dir)


def _batch_number(moment: datetime) -> int:
    """Microseconds from 1970 to a time without zone: names the folder of the batch that starts there."""
    return (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def page_views_incremental_load(views: DataFrame, table_dir: str, quarantine_dir: str, state_dir: str,
                                batch_days: int = 30, stop_after: int | None = None) -> DataFrame:
    """Append page views in received_at batches, resuming where the last committed batch ended.

    A batch covers up to ``batch_days`` of arrival time.  It keeps rows of known
    feeds (others go to the quarantine with a reason), keeps one row per
    event_id (earliest received_at), drops ids already loaded by earlier
    batches, adds ``is_late`` (received more than 24 hours after the view) and
    writes ``<table>/batch=<start>`` with overwrite, so a batch rerun after a
    failure replaces its own files.  Then the greatest received_at that it
    covered is committed under ``state_dir``.  The next batch starts at that
    time, inclusive, so rows that arrive later with the same time, or later in
    an unfinished period, are loaded too.  ``stop_after`` ends the run after
    that many batches (to pause a backfill).
    """
    spark = views.sparkSession
    kind = views.schema["received_at"].dataType

    def at(moment: datetime) -> F.Column:
        return F.lit(moment.isoformat(sep=" ")).cast(kind)

    oldest, newest = (datetime.fromisoformat(v) if v else None for v in views.agg(
        F.min("received_at").cast("string"), F.max("received_at").cast("string")).first())
    done = read_progress(spark, f"{state_dir}/progress")
    start, ran = datetime.fromisoformat(done) if done else oldest, 0
    while start is not None and newest is not None and start <= newest and ran != stop_after:
        end = min(start + timedelta(days=batch_days), newest)
        number = _batch_number(start)
        rows = views.where((F.col("received_at") >= at(start)) & (F.col("received_at") <= at(end)))
        known = F.coalesce(F.col("feed").isin(list(VIEW_FEEDS)), F.lit(False))
        bad = rows.where(~known).withColumn("reason", F.lit("unknown feed"))
        good = first_arrival(rows.where(known), "event_id", "received_at")
        if done:
            # Only committed batches count; a folder left by an interrupted
            # run of this batch is rewritten below.
            loaded = spark.read.parquet(table_dir).where(F.col("batch") < number).select("event_id")
            good = good.join(loaded, "event_id", "left_anti")
            # Batches share the moment where one ends and the next starts.
            seen = spark.read.parquet(quarantine_dir).where((F.col("batch") < number) & (F.col("received_at") == at(start)))
            bad = bad.join(seen.select("event_id", "received_at"), ["event_id", "received_at"], "left_anti").select(bad.columns)
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={number}")
        good = good.withColumn("is_late", micros_between("viewed_at", "received_at") > F.lit(24 * 3_600_000_000))
        good.write.mode("overwrite").parquet(f"{table_dir}/batch={number}")
        done, ran = end.isoformat(sep=" "), ran + 1
        commit_progress(spark, f"{state_dir}/progress", done)
        if end == newest:
            break
        start = end
    return spark.read.parquet(table_dir).select(*views.columns, "is_late")
