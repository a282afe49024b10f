"""Facts over the periods of any period table.

A period is a span of time ``[begin, end)``.  Periods may overlap, be empty, and
last from a moment to a century, so pairing facts with periods costs as many rows
as there are periods over each fact, and distinct counts don't add up.

Here the periods' own begins and ends cut time into numbered segments.  A fact
is only ever placed in its segment.  Segments form a binary tree, and a period
is made up of a few whole nodes of it, two a level at most.

An id counts once in a period: at its first segment there, whose predecessor for
that id lies before the period.  So what has to be kept of the facts is how
often each segment follows each other one, and a running sum over predecessors
answers every period from its nodes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import round_half_up


def period_cuts(periods: DataFrame, begin: str = "begin_period", end: str = "end_period") -> DataFrame:
    """``(cut, cut_no)``: every time at which a period begins or ends, numbered from 1."""
    cuts = periods.select(F.explode(F.array(begin, end)).alias("cut")).where(F.col("cut").isNotNull()).distinct()
    # As long as the period table, not as the facts.
    return cuts.withColumn("cut_no", F.row_number().over(Window.orderBy("cut")).cast("bigint"))


def place_in_segments(facts: DataFrame, time_col: str, cuts: DataFrame) -> DataFrame:
    """``facts`` with ``segment``, the number of cuts up to and including their time.  Rows without a time are left out.

    A day's cuts travel to its facts in one row, with the number of all earlier ones.
    """
    days = (facts.select(F.to_date(time_col).alias("_day")).where(F.col("_day").isNotNull()).distinct()
            .unionByName(cuts.select(F.to_date("cut").alias("_day"), "cut"), allowMissingColumns=True)
            .groupBy("_day").agg(F.collect_list("cut").alias("_cuts")))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum(F.size("_cuts")).over(earlier), F.lit(0)))
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col(time_col)))
    return (facts.withColumn("_day", F.to_date(time_col)).join(days, "_day")
            .withColumn("segment", F.col("_before") + passed).drop("_day", "_cuts", "_before"))


def numbered_periods(periods: DataFrame, cuts: DataFrame, begin: str, end: str) -> DataFrame:
    """``periods`` with the segments they hold, ``[first_segment, end_segment)``; empty ones are left out."""
    return (periods.join(cuts.select(F.col("cut").alias(begin), F.col("cut_no").alias("first_segment")), begin)
            .join(cuts.select(F.col("cut").alias(end), F.col("cut_no").alias("end_segment")), end)
            .where(F.col("first_segment") < F.col("end_segment")).select(*periods.columns, "first_segment", "end_segment"))


def covering_nodes(levels: int) -> Column:
    """The tree nodes (level, node) that make up ``[first_segment, end_segment)``."""
    nodes = []
    for level in range(levels):
        first = F.shiftright(F.col("first_segment") + F.lit((1 << level) - 1), level)
        end = F.shiftright("end_segment", level)
        for node, border in ((first, first), (end - 1, end)):
            nodes.append(F.when((first < end) & (border % 2 == 1), F.struct(F.lit(level).alias("level"), node.alias("node"))))
    return F.array_compact(F.array(*nodes))


def own_nodes(levels: int) -> Column:
    """The tree nodes above ``segment``."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright("segment", level).alias("node")) for level in range(levels)])


def _levels(cuts: DataFrame) -> int:
    return max(cuts.count(), 1).bit_length() + 1


def join_periods(facts: DataFrame, time_col: str, periods: DataFrame, begin: str = "begin_period", end: str = "end_period",
                 how: str = "inner") -> DataFrame:
    """Each fact with every period that holds its time; with ``how="left"`` also those that no period holds.

    Periods meet segments first, and facts meet the periods of their segment,
    so no fact is compared with a period that doesn't hold it.  For counts,
    ``distinct_by_period`` needs no such pairs.
    """
    cuts = period_cuts(periods, begin, end)
    levels, count = _levels(cuts), cuts.agg(F.max("cut_no")).first()[0] or 0
    segments = facts.sparkSession.range(1, count + 1).withColumnRenamed("id", "segment")
    segments = segments.select("segment", F.explode(own_nodes(levels)).alias("_node"))
    held = (numbered_periods(periods, cuts, begin, end).withColumn("_node", F.explode(covering_nodes(levels)))
            .join(segments, "_node").drop("_node", "first_segment", "end_segment"))
    placed = place_in_segments(facts, time_col, cuts)
    if how == "left":
        placed = placed.unionByName(facts.where(F.col(time_col).isNull()), allowMissingColumns=True)
    return placed.join(held, "segment", how).drop("segment")


def distinct_by_period(facts: DataFrame, time_col: str, ids: Mapping[str, Column], periods: DataFrame, key: str,
                       begin: str = "begin_period", end: str = "end_period") -> DataFrame:
    """``key`` and, for each entry of ``ids``, the exact number of distinct values among the facts in the period.

    NULL ids don't count.  Periods in which nothing counts have no row.
    """
    cuts = period_cuts(periods, begin, end)
    levels = _levels(cuts)
    placed = place_in_segments(facts.select(F.col(time_col).alias("_at"), *[c.cast("string").alias(n) for n, c in ids.items()]), "_at", cuts)
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("id")) for n in ids])).alias("_e")
    # An id has at most one row for each segment from here on, however many facts it has.
    seen = placed.select("segment", each).select("segment", "_e.*").where(F.col("id").isNotNull()).distinct()
    previous = F.coalesce(F.lag("segment").over(Window.partitionBy("name", "id").orderBy("segment")), F.lit(-1))
    steps = seen.select("name", "segment", previous.alias("after")).groupBy("name", "segment", "after").agg(F.count("*").alias("n"))
    counted = (steps.select("name", "after", "n", F.explode(own_nodes(levels)).alias("_node"))
               .groupBy("name", "_node", "after").agg(F.sum("n").alias("n")))
    asked = (numbered_periods(periods.select(key, begin, end), cuts, begin, end)
             .select(F.col(key).alias("_key"), (F.col("first_segment") - 1).alias("after"), F.explode(covering_nodes(levels)).alias("_node"))
             .withColumn("name", F.explode(F.array(*map(F.lit, ids)))))
    # The frame includes all rows with the same predecessor.
    so_far = Window.partitionBy("name", "_node").orderBy("after")
    answered = (counted.unionByName(asked, allowMissingColumns=True).withColumn("n", F.sum("n").over(so_far))
                .where(F.col("_key").isNotNull()))
    counts = [F.coalesce(F.sum(F.when(F.col("name") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in ids]
    found = answered.groupBy(F.col("_key").alias(key)).agg(*counts)
    return found.where(reduce(Column.__or__, [F.col(n) > 0 for n in ids]))


def average_by_period(daily: DataFrame, date_col: str, value_col: str, periods: DataFrame, key: str,
                      begin: str = "begin_period", end: str = "end_period") -> DataFrame:
    """``key`` and the mean of ``value_col`` over the daily rows whose day begins in the period, as a half-up whole number.

    Days without a row don't count as zero; a period without any has no row.
    """
    cuts = period_cuts(periods, begin, end)
    days = place_in_segments(daily.select(F.col(date_col).cast("timestamp_ntz").alias("_at"), F.col(value_col).alias("_value")), "_at", cuts)
    days = days.groupBy((F.col("segment") + 1).alias("cut_no")).agg(F.sum("_value").alias("_sum"), F.count("_value").alias("_days"))
    # Totals of all days before each cut; both tables are as short as the calendar and the period table.
    so_far = Window.orderBy("cut_no")
    totals = (cuts.join(days, "cut_no", "left")
              .select("cut_no", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("_sum", "_days")]))
    own = numbered_periods(periods.select(key, begin, end), cuts, begin, end)
    for border in ("first_segment", "end_segment"):
        own = own.join(totals.select(F.col("cut_no").alias(border), F.struct("_sum", "_days").alias(f"_at_{border}")), border)
    total, number = (F.col(f"_at_end_segment.{c}") - F.col(f"_at_first_segment.{c}") for c in ("_sum", "_days"))
    return own.where(number > 0).select(key, round_half_up(total, number, 0).cast("bigint").alias(value_col))


def period_readout(inputs: DataFrame, periods: DataFrame) -> DataFrame:
    """Address inputs, their visitors and the qualified ones in each period that holds any, with the daily average.

    A day's inputs count in full where its first moment lies in the period.
    """
    ids = {"inputs": F.col("input_id"), "visitors": F.col("visitor_id"),
           "qualified": F.when(F.col("qualified_at").isNotNull(), F.col("input_id"))}
    counts = distinct_by_period(inputs, "created_at", ids, periods, "period_key")
    daily = inputs.groupBy(F.to_date("created_at").alias("day")).agg(F.count_distinct("input_id").alias("daily_avg")).where("day IS NOT NULL")
    averages = average_by_period(daily, "day", "daily_avg", periods, "period_key")
    return (periods.select("period_key", "report_date", "period_id").join(counts.where("inputs > 0"), "period_key")
            .join(averages, "period_key", "left"))
