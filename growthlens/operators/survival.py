"""Conversion of customers who could not all be followed equally long.

Whoever registered shortly before the data end has had less time to convert.
Counting them as failures lowers the rate; leaving them out wastes what is known
of them.  The Kaplan-Meier estimate lets each count for as long as it was
followed, and the log-rank test compares two arms on that basis.  Both need only
how many were followed, and how many converted, per arm and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import chi_square_1df_pvalue, date_lit, safe_ratio


def conversion_survival(flags: DataFrame, end, days: int = 14, arms: tuple[str, str] = ("control", "treatment")) -> DataFrame:
    """Per arm and day since registration, from 0 to ``days``: at_risk, converted, conversion_rate and logrank_p.

    ``flags`` has arm, registered_date and gap_days (days until the first view;
    NULL or negative for none).  Rows are followed until ``end``, the last day
    with data, or for ``days``.  logrank_p compares the two ``arms``; it is NULL
    if one is missing or nothing can be compared.
    """
    followed = F.least(F.datediff(date_lit(end), "registered_date"), F.lit(days))
    gap = F.col("gap_days")
    rows = (flags.where(F.col("registered_date") <= date_lit(end)).withColumn("followed", followed)
            .groupBy("arm", "followed", F.when(gap.between(0, F.col("followed")), gap).alias("day")).agg(F.count("*").alias("n")))
    # From here on there are a few hundred rows at most.
    leaves = F.coalesce("day", "followed")
    counts = (rows.withColumn("day_k", F.explode(F.sequence(F.lit(0), F.lit(days)))).groupBy("arm", "day_k")
              .agg(F.coalesce(F.sum(F.when(F.col("day_k") <= leaves, F.col("n"))), F.lit(0)).alias("at_risk"),
                   F.coalesce(F.sum(F.when(F.col("day_k") == F.col("day"), F.col("n"))), F.lit(0)).alias("converted")))
    lost = F.coalesce(safe_ratio("converted", "at_risk"), F.lit(0.0))
    so_far = Window.partitionBy("arm").orderBy("day_k").rowsBetween(Window.unboundedPreceding, 0)
    rated = counts.withColumn("conversion_rate", 1 - F.product(1 - lost).over(so_far))

    # Each day's expected conversions of the first arm, if both converted alike, and their variance.
    day, everything = Window.partitionBy("day_k"), Window.partitionBy()
    own, other = F.col("arm") == arms[0], F.col("arm") == arms[1]
    both = {c: F.sum(F.when(own | other, F.col(c))).over(day).cast("double") for c in ("at_risk", "converted")}
    rival = F.sum(F.when(other, F.col("at_risk"))).over(day)
    tested = rated.withColumns({"_n": both["at_risk"], "_d": both["converted"], "_other": rival})
    share = safe_ratio("at_risk", "_n")
    variance = share * safe_ratio("_other", "_n") * F.col("_d") * safe_ratio(F.col("_n") - F.col("_d"), F.col("_n") - 1)
    total = {name: F.sum(F.when(own, value)).over(everything) for name, value in (
        ("_gap", F.col("converted") - F.col("_d") * share), ("_variance", variance))}
    statistic = F.try_divide(F.pow("_gap", 2), F.col("_variance"))
    return (tested.withColumns(total).withColumn("logrank_p", chi_square_1df_pvalue(statistic))
            .select("arm", "day_k", "at_risk", "converted", "conversion_rate", "logrank_p"))
