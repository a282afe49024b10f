"""Intervals for rates whose rows are not independent: one recipient gets many emails on many days.

The Poisson bootstrap gives each recipient a random weight with mean 1 that goes
for all its rows, adds up the weighted totals, and repeats that often enough to
see how the rates vary.

Recipients with the same totals are interchangeable, and the weights of m of them
add up to one Poisson number with mean m.  So recipients are counted by their
totals first, and a replicate draws one number for each such group, however many
recipients there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import safe_ratio

REPLICATES = 4000


def weighted_totals(groups: DataFrame, totals: list[str], replicates: int = REPLICATES, seed: int = 42) -> DataFrame:
    """``replicate`` and the weighted sum of each of ``totals`` over ``groups`` (whole numbers, and members: how many have them).

    The random numbers depend on a group's totals and ``seed`` only, so reruns agree.
    """

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((replicates, len(totals)), np.int64)
        for frame in frames:
            for row, members in zip(frame[totals].to_numpy(np.int64), frame["members"]):
                digest = hashlib.sha256(f"{seed}:{row.tolist()}".encode()).digest()
                sums += np.random.default_rng(int.from_bytes(digest[:16])).poisson(members, replicates)[:, None] * row
        yield pd.DataFrame(sums, columns=totals).assign(replicate=range(replicates))

    schema = ", ".join(f"{c} bigint" for c in [*totals, "replicate"])
    return groups.mapInPandas(draw, schema).groupBy("replicate").agg(*[F.sum(c).alias(c) for c in totals])


def recipient_intervals(flagged: DataFrame, control: str, test: str, level: float = 0.95) -> DataFrame:
    """Click rate and assessments held per recipient-day, by arm and as the test arm's lift, with bootstrap intervals.

    ``flagged`` holds the experiment's sends with their clicks and held_rows.
    One row per metric and arm: rate, ci_low and ci_high.  The lift needs both arms.
    """
    arms = {"control": control, "test": test}
    days = (flagged.groupBy("email", "arm", F.to_date("sent_at").alias("sent_date"))
            .agg(F.count_distinct("message_id").alias("sent"),
                 F.count_distinct(F.when(F.col("clicks") > 0, F.col("message_id"))).alias("clicked"),
                 F.sum(F.greatest(F.col("clicks"), F.lit(1)) * F.col("held_rows")).cast("bigint").alias("held"))
            .withColumn("days", F.lit(1)))
    parts = ["sent", "clicked", "held", "days"]
    totals = [f"{arm}_{part}" for arm in arms for part in parts]
    people = days.groupBy("email").agg(*[
        F.coalesce(F.sum(F.when(F.col("arm") == label, F.col(part))), F.lit(0)).cast("bigint").alias(f"{arm}_{part}")
        for arm, label in arms.items() for part in parts])
    groups = people.groupBy(totals).agg(F.count("*").alias("members"))
    exact = groups.agg(*[F.sum(F.col(t) * F.col("members")).alias(t) for t in totals]).withColumn("replicate", F.lit(-1))

    metrics = {"click_rate": ("clicked", "sent"), "held_rate": ("held", "days")}
    rates = []
    for metric, (number, base) in metrics.items():
        own = {arm: safe_ratio(f"{arm}_{number}", f"{arm}_{base}") for arm in arms}
        rates += [F.struct(F.lit(metric).alias("metric"), F.lit(label).alias("arm"), rate.alias("rate"))
                  for label, rate in ((control, own["control"]), (test, own["test"]), ("lift", own["test"] - own["control"]))]
    each = (weighted_totals(groups, totals).unionByName(exact)
            .select("replicate", F.explode(F.array(*rates)).alias("r")).select("replicate", "r.*"))
    drawn = F.when(F.col("replicate") >= 0, F.col("rate"))
    return (each.groupBy("metric", "arm")
            .agg(F.max(F.when(F.col("replicate") < 0, F.col("rate"))).alias("rate"),
                 F.percentile(drawn, F.lit((1 - level) / 2)).alias("ci_low"), F.percentile(drawn, F.lit((1 + level) / 2)).alias("ci_high"))
            .where(F.col("rate").isNotNull()))
