"""Credit for onboarding starts, shared among all entry pages on a visitor's path.

Visitors' paths are summed up as a Markov chain: how often each page leads to
each other one, to an input, or to nothing.  A page's credit follows from how many
starts would be lost if every step to it led nowhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import ts_lit
from growthlens.operators.funnel import programme_inputs
from growthlens.sources.dedup import first_arrival

START, INPUT, NONE = "start", "input", "none"


def path_steps(events: DataFrame, reached: DataFrame) -> DataFrame:
    """``(source, target, n)``: how often each step occurs on the paths of ``events`` (visitor_id, page, at, event_id).

    A path leads from the start over its pages to an input if the visitor is
    among ``reached`` (visitor_id), else to none.  Pages are linked within an
    hour first, then hours by their first and last pages, so a visitor with
    very many events is sorted in small parts.
    """
    hours = events.withColumn("hour", F.date_trunc("hour", "at"))
    within = Window.partitionBy("visitor_id", "hour").orderBy("at", "event_id")
    inner = (hours.select(F.lag("page").over(within).alias("source"), F.col("page").alias("target"))
             .where(F.col("source").isNotNull()).groupBy("source", "target").agg(F.count("*").alias("n")))
    moment = F.struct("at", "event_id", "page")
    ends = hours.groupBy("visitor_id", "hour").agg(F.min(moment)["page"].alias("first"), F.max(moment)["page"].alias("last"))
    by_hour = Window.partitionBy("visitor_id").orderBy("hour")
    linked = ends.select("visitor_id", "last", F.coalesce(F.lag("last").over(by_hour), F.lit(START)).alias("source"),
                         F.col("first").alias("target"), F.lead("first").over(by_hour).isNull().alias("at_end"))
    outcome = F.when(F.col("known").isNull(), NONE).otherwise(INPUT)
    closing = (linked.where("at_end").join(reached.select("visitor_id", F.lit(1).alias("known")).distinct(), "visitor_id", "left")
               .select(F.col("last").alias("source"), outcome.alias("target")))
    outer = linked.select("source", "target").unionByName(closing).groupBy("source", "target").agg(F.count("*").alias("n"))
    return inner.unionByName(outer).groupBy("source", "target").agg(F.sum("n").alias("n"))


def chance_of_input(steps: dict[str, dict[str, int]], without: str | None = None) -> float:
    """The chance to get from the start to an input, if every step to ``without`` leads to none."""
    places = list(steps)
    chain, goal = np.eye(len(places)), np.zeros(len(places))
    for i, source in enumerate(places):
        total = sum(steps[source].values())
        for target, n in steps[source].items():
            if target == INPUT:
                goal[i] = n / total
            elif target not in (NONE, without):
                chain[i, places.index(target)] -= n / total
    return float(np.linalg.solve(chain, goal)[places.index(START)])


def page_credit(typing: DataFrame, inputs: DataFrame, markets: DataFrame, pages: Sequence[str], since) -> DataFrame:
    """Per entry page: visitors whose path holds it, removal_effect, credit (adds up to 1) and credited_visitors.

    Paths hold what visitors typed at or after ``since``; they reach an input
    with one since then in a programme market.
    """
    events = first_arrival(typing, "event_id", "typed_at", ["event_id", "typed_at", "anonymous_id", "value"])
    events = (events.where((F.col("typed_at") >= ts_lit(since)) & F.col("value").isin(list(pages)) & F.col("anonymous_id").isNotNull())
              .select(F.col("anonymous_id").alias("visitor_id"), F.col("value").alias("page"), F.col("typed_at").alias("at"), "event_id"))
    steps: dict[str, dict[str, int]] = defaultdict(dict)
    # No more rows than pairs of pages.
    for row in path_steps(events, programme_inputs(inputs, markets, since)).collect():
        steps[row["source"]][row["target"]] = row["n"]
    reached = sum(targets.get(INPUT, 0) for targets in steps.values())
    found = [page for page in pages if page in steps]
    whole = chance_of_input(steps) if reached else 0.0
    effects = {page: 1 - chance_of_input(steps, page) / whole for page in found} if whole else {}
    total = sum(effects.values())
    rows = [(page, effects[page], effects[page] / total, effects[page] / total * reached) if whole else (page, None, None, None) for page in found]
    credit = typing.sparkSession.createDataFrame(rows, "page string, removal_effect double, credit double, credited_visitors double")
    visitors = events.groupBy("page").agg(F.count_distinct("visitor_id").alias("visitors"))
    return visitors.join(F.broadcast(credit), "page").select("page", "visitors", "removal_effect", "credit", "credited_visitors")
