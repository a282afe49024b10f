"""Audiences over any span of days, from stored daily summaries.

Distinct viewers don't add up over days, and reading all views again for each
question is slow.  A theta sketch summarises a set of customers in a bounded
number of bytes; sketches can be united, intersected and subtracted.  So each day
and feed is summarised once, and a question reads a few sketches a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import date_lit
from growthlens.sinks import write_table

# Sketches keep up to 2^14 hashes: a standard error of 0.8% of the united sets.
SKETCH_SIZE = 14


def store_days(views: DataFrame, path: str) -> DataFrame:
    """Write a sketch of the customers in ``views`` per day and feed, and return the whole stored table.

    Pass whole days.  They are written as partitions of their own, so a new day
    leaves the others alone, and a repeated one is replaced.
    """
    days = (views.where(F.col("customer_id").isNotNull() & F.col("viewed_at").isNotNull())
            .groupBy(F.to_date("viewed_at").alias("view_date"), "feed")
            .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("viewers")))
    return write_table(days.repartition("view_date"), path, partition_by=["view_date"], dynamic_overwrite=True)


def audience(days: DataFrame, first, last, feeds: Sequence[str] | None = None) -> DataFrame:
    """One row with ``viewers``, the sketch of all customers from ``first`` to ``last`` in the ``feeds``, or in any."""
    held = days.where(F.col("view_date").between(date_lit(first), date_lit(last)))
    if feeds is not None:
        held = held.where(F.col("feed").isin(list(feeds)))
    return held.agg(F.theta_union_agg("viewers", SKETCH_SIZE).alias("viewers"))


def changes(now: Column, before: Column) -> dict[str, Column]:
    """Estimates that compare two sketches: viewers, and those kept, gained and lost.  A NULL sketch is empty."""
    size, none = F.theta_sketch_estimate, F.lit(0).cast("bigint")
    return {"viewers": F.coalesce(size(now), none), "kept": F.coalesce(size(F.theta_intersection(now, before)), none),
            "gained": F.coalesce(size(F.theta_difference(now, before)), size(now), none),
            "lost": F.coalesce(size(F.theta_difference(before, now)), size(before), none)}


def monthly_changes(days: DataFrame) -> DataFrame:
    """Per month and feed, and over all feeds together: viewers, and how many were kept, gained and lost since the month before."""
    months = (days.select(F.trunc("view_date", "month").alias("month_start"), F.explode(F.array("feed", F.lit("all"))).alias("feed"), "viewers")
              .groupBy("month_start", "feed").agg(F.theta_union_agg("viewers", SKETCH_SIZE).alias("now")))
    before = months.select(F.add_months("month_start", 1).alias("month_start"), "feed", F.col("now").alias("before"))
    compared = changes(F.col("now"), F.col("before"))
    return (months.join(before, ["month_start", "feed"], "left")
            .select("month_start", "feed", *[c.cast("double").alias(name) for name, c in compared.items()]))
