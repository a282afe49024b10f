"""Listing-view analytics over the unified view feeds: sessions, trailing
viewers, new versus returning viewers and approximate daily viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import micros_between, round_half_up, week_start
from growthlens.operators.rollups import trailing_distinct_by_date

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def listing_view_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per customer: views, sessions split by gaps of more than ``gap_minutes``, first and last view.

    Time is cut into buckets of ``gap_minutes``.  All views inside one bucket
    lie within the gap of each other, so only a bucket's earliest view can
    open a session, and it does exactly when the latest view of the
    preceding bucket is more than the gap earlier (or that bucket is empty).
    Buckets are aggregated first and joined to their predecessor, so a
    customer with very many views is spread over many small groups instead
    of being sorted in one task.
    """
    gap = gap_minutes * 60 * 1_000_000
    v = views.where(F.col("customer_id").isNotNull()).select("customer_id", "viewed_at")
    micros = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("viewed_at"))
    buckets = (v.withColumn("_b", F.floor(micros / F.lit(gap)))
               .groupBy("customer_id", "_b")
               .agg(F.count(F.lit(1)).alias("_views"), F.min("viewed_at").alias("_first"),
                    F.max("viewed_at").alias("_last")))
    prev = buckets.select("customer_id", (F.col("_b") + 1).alias("_b"), F.col("_last").alias("_prev_last"))
    linked = buckets.join(prev, ["customer_id", "_b"], "left")
    opens = F.col("_prev_last").isNull() | (micros_between("_prev_last", "_first") > F.lit(gap))
    return (linked.groupBy("customer_id")
            .agg(F.sum("_views").cast("bigint").alias("views"),
                 F.count(F.when(opens, 1)).alias("sessions"),
                 F.min("_first").alias("first_view_at"), F.max("_last").alias("last_view_at")))


def trailing_viewers(spark: SparkSession, views: DataFrame, first, last, days: int = 28) -> DataFrame:
    """Every date from ``first`` to ``last`` with distinct customers viewing in the trailing ``days``."""
    facts = views.select("customer_id", F.to_date("viewed_at").alias("view_date"))
    return trailing_distinct_by_date(spark, facts, "customer_id", "view_date", first, last, days, "viewers")


def weekly_new_vs_returning(views: DataFrame) -> DataFrame:
    """Per view week: customers in their first viewing week versus returning customers."""
    v = views.where(F.col("customer_id").isNotNull())
    weeks = v.select("customer_id", week_start("viewed_at").alias("week_start")).distinct()
    first = v.groupBy("customer_id").agg(week_start(F.min("viewed_at")).alias("first_week"))
    rows = weeks.join(first, "customer_id")
    is_new = F.col("week_start") == F.col("first_week")
    return (rows.groupBy("week_start")
            .agg(F.count(F.when(is_new, 1)).alias("new_viewers"),
                 F.count(F.when(~is_new, 1)).alias("returning_viewers"))
            .withColumn("total", F.col("new_viewers") + F.col("returning_viewers")))


def viewer_retention(app_users: DataFrame, views: DataFrame) -> DataFrame:
    """Per registration week and week since registration: customers with a listing view, and their share.

    Weeks since registration are full spans of seven days from a customer's own
    registration date; views before it don't count.
    """
    customers = (app_users.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.to_date(F.min("created_at")).alias("registered_date"))
                 .select(F.col("customer_id").cast("string").alias("customer_id"), "registered_date",
                         week_start("registered_date").alias("cohort_week")))
    sizes = customers.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    days = views.select("customer_id", F.to_date("viewed_at").alias("view_date")).distinct()
    week = F.floor(F.datediff("view_date", "registered_date") / 7).cast("int")
    seen = (customers.join(days, "customer_id").where(F.col("view_date") >= F.col("registered_date"))
            .groupBy("cohort_week", week.alias("week_number")).agg(F.count_distinct("customer_id").alias("viewers")))
    return (seen.join(sizes, "cohort_week")
            .select("cohort_week", "week_number", "cohort_size", "viewers",
                    round_half_up("viewers", "cohort_size", 4).alias("retention")))


def approx_daily_viewers(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per view date: HyperLogLog++ estimate of distinct customers (relative std. error ``rsd``)."""
    return (views.where(F.col("customer_id").isNotNull())
            .groupBy(F.to_date("viewed_at").alias("view_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("viewers_estimate")))
