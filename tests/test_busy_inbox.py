"""One inbox that gets most of all email is spread over many groups."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from growthlens.operators.timelines import totals_over_time


def test_a_million_times_of_one_key_are_spread_over_its_minutes(spark):
    """A made-up inbox with a send every 86 milliseconds of one day; every thousandth row is a view."""
    at = F.timestamp_add("MILLISECOND", F.col("id") * 86, F.lit("2025-03-01").cast("timestamp_ntz"))
    line = spark.range(1_000_000).select(F.lit("inbox").alias("email"), at.alias("at"), F.when(F.col("id") % 1000 == 999, at).alias("viewed_at"))
    found = totals_over_time(line, "email", "at", {"next": ("min", "viewed_at")}, F.col("viewed_at").isNull())
    late = F.timestamp_diff("MILLISECOND", F.col("at"), F.col("next"))
    place = F.timestamp_diff("MILLISECOND", F.lit("2025-03-01").cast("timestamp_ntz"), F.col("at")) / 86
    assert found.count() == 999_000 and found.where(~late.eqNullSafe((999 - place % 1000) * 86)).isEmpty()
    # The rows are dealt out by their minute; the inbox, being the same in all, drops out of the plan.
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().toString())
    assert "_minute" in {re.sub(r"#\d+", "", keys) for keys in dealt}, dealt
