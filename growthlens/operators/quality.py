"""Data-quality audits of the raw event exports: repeated rows and late arrivals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import micros_between
from growthlens.sources.dedup import first_arrival

# Event key of each raw table audited for repeats.
EVENT_KEYS = {
    "email_events": ["event_id"],
    "page_views": ["event_id"],
    "address_typing": ["event_id"],
    "decisions": ["visitor_id", "experiment_id", "variation_id", "decided_at"],
    "buyer_offers": ["offer_id", "snapshot_at"],
}


def row_digest(columns: Sequence[str]) -> F.Column:
    """SHA-256 of a row of plain values; NULL differs from every text."""
    # In a JSON list each value is quoted and NULL is not, so no two rows share a text.
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256))


def duplicate_row_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = EVENT_KEYS) -> DataFrame:
    """Per table: rows, distinct whole rows, distinct event keys and rows beyond one per key.

    NULL fields compare equal.  Whole rows are compared by a digest, so long
    texts stay out of the shuffle.  Each table is one aggregate; no rows are joined.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(row_digest(df.columns)).alias("distinct_rows"),
            F.count_distinct(F.struct(*keys[name])).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "distinct_keys"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("extra_rows", F.col("rows") - F.col("distinct_keys"))


def late_arrival_report(email_events: DataFrame, page_views: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per source and event date: events, events arriving more than ``late_hours`` late, max delay."""
    email = first_arrival(email_events, columns=["event_id", "created_at", "received_at"]).select(
        F.lit("email_events").alias("source"), "event_id", F.col("created_at").alias("event_at"), "received_at")
    views = first_arrival(page_views, columns=["event_id", "feed", "viewed_at", "received_at"]).select(
        F.concat(F.lit("page_views:"), F.col("feed")).alias("source"), "event_id",
        F.col("viewed_at").alias("event_at"), "received_at")
    rows = email.unionByName(views).withColumn("_delay", micros_between("event_at", "received_at"))
    return (rows.groupBy("source", F.to_date("event_at").alias("event_date"))
            .agg(F.count("event_id").alias("events"),
                 F.count(F.when(F.col("_delay") > F.lit(late_hours * 3_600_000_000), F.col("event_id")))
                 .alias("late_events"),
                 (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))
