"""Daily and trailing-period rollups.

A period ``N`` on report date ``d`` covers the half-open day window
``[d - (N-1), d + 1)``: ``D1`` is the day itself, ``T7`` the trailing week,
``T28`` four weeks.

Distinct counts do not add across days, and a range join of facts against
a calendar of overlapping windows costs facts x window length (or plans as
a nested-loop join).  Instead, ids are reduced to distinct (id, day) pairs,
and each pair contributes only the report dates that the id's previous
active day did not already cover: ``[max(day, prev + N), day + N - 1]``.
These spans partition the days on which the id is counted, so summing them
per report date gives the exact distinct count.  Spans are aggregated by
(start, end) before being expanded, so the expansion is bounded by the
calendar (days x N), not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import date_lit, date_or_today, overlay_year_2000, round_half_up

# Rollup periods: name -> window length in days.
PERIODS = {"D1": 1, "T7": 7, "T28": 28}


def calendar(spark: SparkSession, first, last, name: str = "report_date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive (dates known up front)."""
    a = dt.date.fromisoformat(str(first)[:10])
    b = dt.date.fromisoformat(str(last)[:10])
    n = (b - a).days + 1
    return spark.range(0, max(n, 0), numPartitions=1).select(
        F.date_add(date_lit(a), F.col("id").cast("int")).alias(name))


def trailing_distinct_counts(df: DataFrame, id_col: str, day_col: str,
                             periods: Mapping[str, int]) -> DataFrame:
    """Exact distinct ``id_col`` per report date and period over trailing windows.

    ``day_col`` is a date column.  Returns ``(report_date, period_id,
    distinct_ids)`` for every report date whose window holds at least one id.
    """
    pairs = (df.select(F.col(id_col).alias("_id"), F.col(day_col).alias("_day"))
             .where(F.col("_id").isNotNull() & F.col("_day").isNotNull()).distinct())
    # After the distinct, an id has at most one row per calendar day, so the
    # per-id window is bounded by the calendar span even for the hottest id.
    w = Window.partitionBy("_id").orderBy("_day")
    pairs = pairs.withColumn("_prev", F.lag("_day").over(w))
    plist = F.array(*[F.struct(F.lit(k).alias("period_id"), F.lit(int(n)).alias("n"))
                      for k, n in periods.items()])
    spans = pairs.select("_day", "_prev", F.explode(plist).alias("_p"))
    n = F.col("_p.n")
    start = F.when(F.col("_prev").isNull(), F.col("_day")).otherwise(
        F.greatest(F.col("_day"), F.date_add(F.col("_prev"), n)))
    end = F.date_add(F.col("_day"), n - 1)
    spans = (spans.select(F.col("_p.period_id").alias("period_id"), start.alias("s"), end.alias("e"))
             .where(F.col("s") <= F.col("e"))
             .groupBy("period_id", "s", "e").agg(F.count(F.lit(1)).alias("ids")))
    days = spans.select("period_id", F.explode(F.sequence("s", "e")).alias("report_date"), "ids")
    return days.groupBy("report_date", "period_id").agg(F.sum("ids").cast("bigint").alias("distinct_ids"))


def input_days(inputs: DataFrame, since, longest: int) -> DataFrame:
    """(input_id, day) of the inputs that windows of up to ``longest`` days can hold from report date ``since`` on."""
    first = F.date_sub(date_lit(since), longest - 1).cast("timestamp_ntz")
    return inputs.where(F.col("created_at") >= first).select("input_id", F.to_date("created_at").alias("day"))


def inputs_by_period(inputs: DataFrame, since, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """Distinct inputs per report date (on or after ``since``) and period, with per-day figures."""
    facts = input_days(inputs, since, max(periods.values()))
    counts = trailing_distinct_counts(facts, "input_id", "day", periods)
    length = F.element_at(F.create_map(*[x for k, v in periods.items() for x in (F.lit(k), F.lit(float(v)))]),
                          F.col("period_id"))
    return (counts.where(F.col("report_date") >= date_lit(since))
            .select("report_date", "period_id", F.year("report_date").alias("year"),
                    overlay_year_2000("report_date").alias("month_day"),
                    F.col("distinct_ids").alias("inputs"),
                    (F.col("distinct_ids") / length).alias("inputs_per_day")))


def period_pivot(inputs: DataFrame, since, as_of=None) -> DataFrame:
    """Dashboard pivot: per report date, T7 distinct inputs / 7 (rounded) and D1 inputs.

    Report dates run from ``since`` to 7 days before ``as_of`` (default: today)
    and need at least one input in their T7 window; newest first.
    """
    counts = trailing_distinct_counts(input_days(inputs, since, 7), "input_id", "day", {"D1": 1, "T7": 7})
    last = F.date_sub(date_or_today(as_of), 7)
    wide = (counts.where((F.col("report_date") >= date_lit(since)) & (F.col("report_date") <= last))
            .groupBy("report_date")
            .agg(F.sum(F.when(F.col("period_id") == "T7", F.col("distinct_ids")).otherwise(0)).alias("t7"),
                 F.sum(F.when(F.col("period_id") == "D1", F.col("distinct_ids")).otherwise(0)).alias("d1"))
            .where(F.col("t7") > 0))
    return (wide.select(F.year("report_date").alias("year"), "report_date",
                        overlay_year_2000("report_date").alias("month_day"),
                        round_half_up("t7", F.lit(7), 0).cast("bigint").alias("inputs_t7"),
                        F.col("d1").cast("bigint").alias("inputs_d1"))
            .orderBy(F.col("report_date").desc()))


def trailing_daily_average(daily: DataFrame, date_col: str, measures: Mapping[str, str], as_of=None,
                           days: int = 7) -> DataFrame:
    """Per report date before ``as_of`` (default: today): mean of each measure over the daily
    rows in the trailing ``days`` window, rounded half up to whole numbers.

    Days without a daily row are not counted as zero; report dates extend
    up to ``days - 1`` past the last daily row.  ``measures`` maps an output
    name to a daily column.  The daily table has one row per date, so the
    ``days``-fold expansion is bounded by the calendar.
    """
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    spread = daily.select(F.explode(offsets).alias("_k"), F.col(date_col).alias("_d"),
                          *[F.col(c).alias(f"_m_{o}") for o, c in measures.items()])
    spread = spread.withColumn("report_date", F.date_add("_d", F.col("_k")))
    agg = (spread.where(F.col("report_date") < date_or_today(as_of))
           .groupBy("report_date")
           .agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(f"_m_{o}").alias(f"_s_{o}") for o in measures]))
    return (agg.select("report_date", *[round_half_up(f"_s_{o}", "_rows", 0).cast("bigint").alias(o)
                                        for o in measures])
            .orderBy(F.col("report_date").desc()))


def inputs_year_over_year(spark: SparkSession, inputs: DataFrame, first, last) -> DataFrame:
    """Per report date from ``first`` to ``last``: T7 daily average of distinct inputs,
    the value for the same month and day a year earlier, and the relative change."""
    a = dt.date.fromisoformat(str(first)[:10])
    b = dt.date.fromisoformat(str(last)[:10])
    lo = dt.date(a.year - 1, 1, 1) - dt.timedelta(days=7)
    facts = (inputs.where((F.to_date("created_at") >= date_lit(lo)) & (F.to_date("created_at") <= date_lit(b)))
             .select("input_id", F.to_date("created_at").alias("day")))
    t7 = (trailing_distinct_counts(facts, "input_id", "day", {"T7": 7})
          .select("report_date", (F.col("distinct_ids") / F.lit(7.0)).alias("t7")))
    cal = calendar(spark, a, b)
    prior_date = F.when(~((F.month("report_date") == 2) & (F.dayofmonth("report_date") == 29)),
                        F.add_months(F.col("report_date"), -12))
    cur = cal.join(t7, "report_date", "left").select(
        "report_date", F.coalesce(F.col("t7"), F.lit(0.0)).alias("inputs_t7"), prior_date.alias("prior_date"))
    prior_cal = calendar(spark, dt.date(a.year - 1, 1, 1), b, name="prior_date")
    prior = (prior_cal.join(t7.withColumnRenamed("report_date", "prior_date"), "prior_date", "left")
             .select("prior_date", F.coalesce(F.col("t7"), F.lit(0.0)).alias("prior_t7")))
    out = cur.join(prior, "prior_date", "left")
    change = F.when(F.col("prior_t7") != 0, F.col("inputs_t7") / F.col("prior_t7") - 1)
    return out.select("report_date", "inputs_t7", "prior_t7", change.alias("yoy_change"))


def trailing_distinct_by_date(spark: SparkSession, facts: DataFrame, id_col: str, day_col: str,
                              first, last, days: int, out_col: str) -> DataFrame:
    """Every calendar date from ``first`` to ``last`` with the distinct ids active in the
    trailing ``days`` window (0 when none)."""
    b = dt.date.fromisoformat(str(last)[:10])
    facts = facts.where(F.col(day_col) <= date_lit(b))
    counts = trailing_distinct_counts(facts, id_col, day_col, {"W": days}).drop("period_id")
    return (calendar(spark, first, last).join(counts, "report_date", "left")
            .select("report_date", F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias(out_col)))


def rollup_periods(facts: DataFrame, day_col: str, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """The period dimension over the span of ``day_col``: (date, period_id, begin_period, end_period).

    For report date ``d`` and a period of ``N`` days the window is the
    half-open ``[begin_period, end_period) = [d - (N-1), d + 1)``.  The span
    is found with one global aggregate and expanded by Spark, so no dates
    travel through the driver; the output is bounded by the calendar span
    times the number of periods.
    """
    span = facts.agg(F.min(F.col(day_col)).alias("_first"), F.max(F.col(day_col)).alias("_last"))
    plist = F.array(*[F.struct(F.lit(k).alias("period_id"), F.lit(int(n)).alias("n")) for k, n in periods.items()])
    days = span.where(F.col("_first").isNotNull()).select(
        F.explode(F.sequence("_first", "_last")).alias("date"), F.explode(plist).alias("_p"))
    return days.select("date", F.col("_p.period_id").alias("period_id"),
                       F.date_sub("date", F.col("_p.n") - 1).alias("begin_period"),
                       F.date_add("date", 1).alias("end_period"))
