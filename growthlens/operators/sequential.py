"""Watching a running experiment every day without raising its false-alarm rate.

An ordinary test allows one look.  Looking each day and stopping at the first
good p-value finds a difference too often where there is none.  The mixture
likelihood ratio weighs all possible differences against none; under no
difference it exceeds 1/p at any time with a probability of p at most.  So the
smallest 1/ratio so far is a p-value on every day, and one may stop on any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import safe_ratio
from growthlens.operators.email_experiment import CLICK

# Variance of the differences expected beforehand: about one percentage point either way.
EXPECTED_VARIANCE = 0.0001


def daily_entries(sends: DataFrame, events: DataFrame, control: str, test: str) -> DataFrame:
    """Per date: recipients who enter the experiment, by arm, and entry messages first known to be clicked.

    A recipient enters with its earliest send, in that send's arm (ties: control
    first, then the smallest message_id).
    """
    first = F.min(F.struct("created_at", (F.col("arm") != control).alias("other"), "message_id", "arm"))
    entries = sends.groupBy("email").agg(first.alias("e")).select("e.message_id", "e.arm", F.to_date("e.created_at").alias("entered"))
    clicks = events.where(F.col("event_name") == CLICK).groupBy("message_id").agg(F.to_date(F.min("created_at")).alias("clicked"))
    facts = entries.join(clicks, "message_id", "left")
    each = F.explode(F.array(F.struct(F.col("entered").alias("watch_date"), F.lit(1).alias("entry"), F.lit(0).alias("click")),
                             F.struct(F.greatest("entered", "clicked").alias("watch_date"), F.lit(0).alias("entry"),
                                      F.col("clicked").isNotNull().cast("int").alias("click"))))
    return facts.select("arm", each.alias("f")).groupBy("f.watch_date").agg(*[
        F.coalesce(F.sum(F.when(F.col("arm") == label, F.col(f"f.{what}"))), F.lit(0)).alias(f"{arm}_{name}")
        for arm, label in (("control", control), ("test", test)) for what, name in (("entry", "recipients"), ("click", "clicked"))])


def watched_difference(daily: DataFrame, level: float = 0.05, expected_variance: float = EXPECTED_VARIANCE,
                       by: Sequence[str] = ()) -> DataFrame:
    """Per watch_date on which someone enters: totals so far, the always-valid p_value, and whether to stop.

    ``daily`` has each date's new recipients and clicked ones, by arm.  The
    columns ``by`` tell several experiments apart.
    """
    so_far = Window.partitionBy(*by).orderBy("watch_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["control_recipients", "control_clicked", "test_recipients", "test_clicked"]
    days = daily.withColumn("_entered", F.col("control_recipients") + F.col("test_recipients"))
    days = days.withColumns({c: F.sum(c).over(so_far) for c in counts}).where("_entered > 0")
    rate = {arm: safe_ratio(f"{arm}_clicked", f"{arm}_recipients") for arm in ("control", "test")}
    pooled = safe_ratio(F.col("control_clicked") + F.col("test_clicked"), F.col("control_recipients") + F.col("test_recipients"))
    parts = F.try_divide(F.lit(1.0), F.col("control_recipients")) + F.try_divide(F.lit(1.0), F.col("test_recipients"))
    days = days.withColumns({"_v": pooled * (1 - pooled) * parts, "_d": rate["test"] - rate["control"]})
    v, prior = F.col("_v"), F.lit(expected_variance)
    # As a logarithm, since the ratio itself can be too large for a double.
    ratio = F.log(v / (v + prior)) / 2 + F.try_divide(F.pow("_d", 2) * prior, 2 * v * (v + prior))
    days = days.withColumn("_log", F.when(v > 0, ratio).otherwise(0.0))
    p_value = F.exp(-F.greatest(F.max("_log").over(so_far), F.lit(0.0)))
    return days.withColumn("p_value", p_value).select(*by, "watch_date", *counts, "p_value", (F.col("p_value") <= level).alias("stop"))
