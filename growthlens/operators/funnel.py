"""Seller funnel: entry-page attribution, daily starts, market and weekly funnels.

Onboarding starts are attributed to entry pages by the visitor's address-box
events, at any time before or after the input.  The market list is a small
dimension (one row per market) and is broadcast; every other join is a
shuffle join that adaptive execution may turn into a broadcast when the
runtime size is small, and whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import round_half_up, safe_ratio, ts_lit, week_start


def _tag_to_page(tag_pages: Mapping[str, str]):
    expr = None
    for tag, page in tag_pages.items():
        expr = (F.when(F.col("value") == tag, F.lit(page)) if expr is None
                else expr.when(F.col("value") == tag, F.lit(page)))
    return expr


def programme_inputs(inputs: DataFrame, markets: DataFrame, since) -> DataFrame:
    """Inputs created at or after ``since`` in a market whose programme flag is not NULL."""
    programme = markets.where(F.col("programme_active").isNotNull()).select("market_code")
    # The market list has one row per market, a bound independent of data volume.
    return (inputs.where((F.col("created_at") >= ts_lit(since)) & F.col("visitor_id").isNotNull())
            .join(F.broadcast(programme), "market_code", "left_semi")
            .select("input_id", "visitor_id", F.to_date("created_at").alias("created_date")))


def entry_page_attribution(inputs: DataFrame, markets: DataFrame, typing: DataFrame, since,
                           tag_pages: Mapping[str, str]) -> DataFrame:
    """One (input_id, created_date, page) row per matching address-box event of the visitor.

    Repeated typing rows give repeated output rows, as attribution is per event.
    """
    events = (typing.where(F.col("value").isin(list(tag_pages)))
              .select(F.col("anonymous_id").alias("visitor_id"), _tag_to_page(tag_pages).alias("page")))
    return (programme_inputs(inputs, markets, since).join(events, "visitor_id")
            .select("input_id", "created_date", "page"))


def attributed_pages(inputs: DataFrame, markets: DataFrame, typing: DataFrame, since,
                     tag_pages: Mapping[str, str]) -> DataFrame:
    """Distinct (input_id, created_date, page): attribution without per-event repeats.

    Typing events are reduced to distinct (visitor, page) before the join, so
    a visitor who typed thousands of times joins once per page.
    """
    events = (typing.where(F.col("value").isin(list(tag_pages)))
              .select(F.col("anonymous_id").alias("visitor_id"), _tag_to_page(tag_pages).alias("page"))
              .distinct())
    return (programme_inputs(inputs, markets, since).join(events, "visitor_id")
            .select("input_id", "created_date", "page"))


def daily_starts_by_page(attributed: DataFrame, pages: Mapping[str, str]) -> DataFrame:
    """Per created date: distinct inputs per page (``pages`` maps output column -> page) and their sum."""
    aggs = [F.count_distinct(F.when(F.col("page") == page, F.col("input_id"))).alias(name)
            for name, page in pages.items()]
    total = sum((F.col(name) for name in pages), F.lit(0))
    return (attributed.groupBy("created_date").agg(*aggs)
            .withColumn("total_starts", total.cast("bigint")))


def entry_page_share(attributed: DataFrame, page: str, all_label: str = "all") -> DataFrame:
    """Per created date: inputs from any entry page, from ``page``, and the share (4 decimals)."""
    out = (attributed.groupBy("created_date")
           .agg(F.count_distinct(F.when(F.col("page") == all_label, F.col("input_id"))).alias("all_starts"),
                F.count_distinct(F.when(F.col("page") == page, F.col("input_id"))).alias("homepage_starts"))
           .where(F.col("all_starts") > 0))
    return out.select("created_date", "all_starts", "homepage_starts",
                      round_half_up("homepage_starts", "all_starts", 4).alias("homepage_share"))


def market_daily_inputs(inputs: DataFrame, markets: DataFrame) -> DataFrame:
    """Per created date and market code as stored: inputs, qualified, visitors, programme flag."""
    daily = (inputs.groupBy(F.to_date("created_at").alias("created_date"), "market_code")
             .agg(F.count(F.lit(1)).alias("inputs"),
                  F.count("qualified_at").alias("qualified"),
                  F.count_distinct("visitor_id").alias("visitors")))
    flags = markets.select("market_code", "programme_active")
    return (daily.join(F.broadcast(flags), "market_code", "left")
            .select("created_date", "market_code", "inputs", "qualified", "visitors", "programme_active"))


def completed_flip_inputs(leads: DataFrame, assessments: DataFrame) -> DataFrame:
    """Distinct input_id with a lead whose flip has a completed assessment."""
    done = (assessments.where(F.col("assisted_completed_at").isNotNull() | F.col("self_completed_at").isNotNull())
            .select("flip_id"))
    return (leads.where(F.col("flip_id").isNotNull()).select("input_id", "flip_id")
            .join(done, "flip_id", "left_semi").select("input_id").distinct())


def seller_funnel_weekly(inputs: DataFrame, leads: DataFrame, assessments: DataFrame,
                         offers: DataFrame) -> DataFrame:
    """Per input week: inputs, qualified, with a lead, assessed, with a viewed offer."""
    with_lead = leads.select("input_id").distinct().withColumn("_lead", F.lit(True))
    assessed = completed_flip_inputs(leads, assessments).withColumn("_assessed", F.lit(True))
    viewed = (leads.select("input_id", "lead_id")
              .join(offers.where(F.col("viewed_at").isNotNull()).select("lead_id"), "lead_id", "left_semi")
              .select("input_id").distinct().withColumn("_viewed", F.lit(True)))
    rows = (inputs.select("input_id", "created_at", "qualified_at")
            .join(with_lead, "input_id", "left").join(assessed, "input_id", "left").join(viewed, "input_id", "left"))
    ids = F.col("input_id")
    return (rows.groupBy(week_start("created_at").alias("week_start"))
            .agg(F.count_distinct(ids).alias("inputs"),
                 F.count_distinct(F.when(F.col("qualified_at").isNotNull(), ids)).alias("qualified"),
                 F.count_distinct(F.when(F.col("_lead"), ids)).alias("with_lead"),
                 F.count_distinct(F.when(F.col("_assessed"), ids)).alias("assessed"),
                 F.count_distinct(F.when(F.col("_viewed"), ids)).alias("offer_viewed")))


def address_resubmissions(inputs: DataFrame) -> DataFrame:
    """Per address token entered two or more times: submissions, visitors, qualified, span."""
    return (inputs.where(F.col("address_token").isNotNull())
            .groupBy("address_token")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct("visitor_id").alias("visitors"),
                 F.count("qualified_at").alias("qualified"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .where(F.col("submissions") >= 2))


def lead_offer_summary(leads: DataFrame, offers: DataFrame) -> DataFrame:
    """Per lead: offers, viewed offers, first offer and view times, auto-generated offers."""
    per_lead = offers.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("offers"), F.count("viewed_at").alias("viewed"),
        F.min("created_at").alias("first_offer_at"), F.min("viewed_at").alias("first_view_at"),
        F.count(F.when(F.col("auto_generated"), 1)).alias("auto_offers"))
    out = leads.select("lead_id", "input_id").join(per_lead, "lead_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("lead_id", "input_id", F.coalesce("offers", zero).alias("offers"),
                      F.coalesce("viewed", zero).alias("viewed"), "first_offer_at", "first_view_at",
                      F.coalesce("auto_offers", zero).alias("auto_offers"))


def assessment_held_weekly(assessments: DataFrame) -> DataFrame:
    """Per week of the earlier completion time: held, assisted, self-serve, distinct flips."""
    held_at = F.least("assisted_completed_at", "self_completed_at")
    return (assessments.where(held_at.isNotNull())
            .groupBy(week_start(held_at).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("held"), F.count("assisted_completed_at").alias("assisted"),
                 F.count("self_completed_at").alias("self_serve"), F.count_distinct("flip_id").alias("flips")))


def lead_join_coverage(inputs: DataFrame, leads: DataFrame) -> DataFrame:
    """How well qualified inputs join to leads: joined rows, matched rows, ratio.

    Leads are counted per input first, so the left join's fan-out is summed
    (``max(1, leads)`` rows per input) instead of materialised.
    """
    per_input = leads.groupBy("input_id").agg(F.count(F.lit(1)).alias("_leads"))
    rows = (inputs.where(F.col("qualified_at").isNotNull()).select("input_id")
            .join(per_input, "input_id", "left")
            .select(F.coalesce("_leads", F.lit(0)).alias("_leads")))
    out = rows.agg(F.sum(F.greatest("_leads", F.lit(1))).cast("bigint").alias("input_keys"),
                   F.sum("_leads").cast("bigint").alias("matched"))
    return out.select(F.coalesce("input_keys", F.lit(0).cast("bigint")).alias("input_keys"),
                      F.coalesce("matched", F.lit(0).cast("bigint")).alias("matched"),
                      safe_ratio("matched", "input_keys").alias("match_ratio"))
