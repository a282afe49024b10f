"""Listing-page conversion experiment.

Visitors assigned in an experiment who submitted an address form the
cohort.  Their customers' buyer-app registrations (in one channel) are
matched to the first listing-page view after the experiment start, from
four view feeds unified to customer ids.  A cohort row converts when that
first view falls 0-14 calendar days after registration.

Rates average cohort rows, not customers: a customer with several cohort
rows, accounts or arms counts on each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import WHITE_SPACE, Z95, date_lit, round_half_up, safe_ratio, ts_lit
from growthlens.sources.dedup import first_arrival

LISTING_PAGE = "Property Detail"


def experiment_cohort(decisions: DataFrame, inputs: DataFrame, experiment_id: str,
                      control_variation: str, treatment_variation: str, start) -> DataFrame:
    """Distinct (visitor_id, arm, customer_id, input_date) for assigned visitors with an input after ``start``."""
    arm = (F.when(F.col("variation_id") == treatment_variation, "treatment")
           .when(F.col("variation_id") == control_variation, "control").otherwise("error"))
    assigned = (decisions.where(F.col("experiment_id") == experiment_id)
                .select("visitor_id", arm.alias("arm")).distinct())
    submitted = (inputs.where((F.col("created_at") > ts_lit(start)) & F.col("visitor_id").isNotNull())
                 .select("visitor_id", "customer_id", F.to_date("created_at").alias("input_date")).distinct())
    # Both sides are reduced to distinct values first, so a visitor with many
    # decisions or inputs joins once per distinct combination.
    return assigned.join(submitted, "visitor_id").select("visitor_id", "arm", "customer_id", "input_date").distinct()


def unified_listing_views(page_views: DataFrame, app_users: DataFrame, web_accounts: DataFrame) -> DataFrame:
    """Listing views from the iOS, Android, legacy web and web feeds as (customer_id, viewed_at, feed).

    Mobile feeds resolve their app user id to a customer in one hop, legacy
    web in two (web user, then app user); the current web feed keeps views
    whose user reference mentions ``customer`` (any case) and takes the
    reference from its tenth character.  Duplicated deliveries count once.
    """
    # One copy per event id (the earliest delivery) before any filter: the
    # first delivery is the view of record even when a later row reuses the id.
    views = first_arrival(page_views, columns=["event_id", "feed", "user_ref", "page_name", "viewed_at"])
    views = views.where(
        F.col("feed").isin("ios", "android")
        | ((F.col("feed") == "web_legacy") & (F.col("page_name") == LISTING_PAGE))
        | ((F.col("feed") == "web") & (F.col("page_name") == LISTING_PAGE)
           & F.lower(F.col("user_ref")).contains("customer")))
    accounts = app_users.select("app_user_id", F.col("customer_id").cast("string").alias("customer_id"))

    mobile = (views.where(F.col("feed").isin("ios", "android"))
              .select(F.col("user_ref").try_cast("bigint").alias("app_user_id"), "viewed_at", "feed")
              .join(accounts, "app_user_id"))
    legacy = (views.where(F.col("feed") == "web_legacy")
              .select(F.col("user_ref").try_cast("bigint").alias("web_user_id"), "viewed_at", "feed")
              .join(web_accounts.where(F.col("app_user_id").isNotNull()).select("web_user_id", "app_user_id"),
                    "web_user_id")
              .join(accounts, "app_user_id"))
    web = (views.where(F.col("feed") == "web")
           .select(F.substring(F.col("user_ref"), 10, 1 << 30).alias("customer_id"), "viewed_at", "feed"))
    parts = [p.select("customer_id", "viewed_at", "feed") for p in (mobile, legacy, web)]
    return reduce(DataFrame.unionByName, parts)


def first_view_after(views: DataFrame, start) -> DataFrame:
    """Per customer_id (NULL is a group): earliest view strictly after ``start``."""
    return (views.where(F.col("viewed_at") > ts_lit(start))
            .groupBy("customer_id").agg(F.min("viewed_at").alias("first_view_at")))


def conversion_window_flags(cohort: DataFrame, app_users: DataFrame, first_views: DataFrame,
                            channel: str, start, lo: int = 0, hi: int = 14) -> DataFrame:
    """Cohort rows joined to registrations in ``channel`` after the start day, with the
    calendar-day gap to the first view and a ``lo``..``hi`` conversion flag."""
    regs = (app_users.where((F.col("channel") == channel) & F.col("customer_id").isNotNull()
                            & (F.col("created_at") > ts_lit(start))
                            & (F.to_date("created_at") > date_lit(start)))
            .select("customer_id", F.to_date("created_at").alias("registered_date")))
    rows = cohort.where(F.col("customer_id").isNotNull()).join(regs, "customer_id")
    fv = first_views.select(F.col("customer_id").alias("view_customer"), "first_view_at")
    rows = rows.join(fv, F.col("customer_id").cast("string") == F.col("view_customer"), "left")
    gap = F.datediff(F.to_date("first_view_at"), F.col("registered_date"))
    converted = F.when(gap.between(lo, hi), 1).otherwise(0)
    return rows.select("customer_id", "arm", "registered_date", "input_date", "first_view_at",
                       gap.cast("int").alias("gap_days"), converted.cast("int").alias("converted"))


def all_experiments_readout(decisions: DataFrame, inputs: DataFrame, app_users: DataFrame, views: DataFrame,
                            channel: str, lo: int = 0, hi: int = 14, experiment_id: str | None = None,
                            start_date=None) -> DataFrame:
    """Conversion per experiment and variation, each counted from its start date.

    An experiment starts on the date of its earliest decision, or on
    ``start_date``.  ``experiment_id`` limits the readout to one experiment.
    The rules are those of ``conversion_window_flags``.
    """
    if experiment_id is not None:
        decisions = decisions.where(F.col("experiment_id") == experiment_id)
    first = F.to_date(F.min("decided_at")) if start_date is None else F.max(date_lit(start_date))
    starts = decisions.groupBy("experiment_id").agg(first.alias("start_date"))
    assigned = decisions.select("experiment_id", "variation_id", "visitor_id").distinct().join(starts, "experiment_id")
    # Of inputs on one day, the latest is after the start if any is.
    submitted = (inputs.where(F.col("visitor_id").isNotNull() & F.col("customer_id").isNotNull())
                 .groupBy("visitor_id", "customer_id", F.to_date("created_at").alias("input_date"))
                 .agg(F.max("created_at").alias("last_input_at")))
    cohort = (assigned.join(submitted, "visitor_id")
              .where(F.col("last_input_at") > F.col("start_date").cast("timestamp_ntz")))
    registered = (app_users.where(F.col("channel") == channel)
                  .select("customer_id", F.to_date("created_at").alias("registered_date")))
    rows = cohort.join(registered, "customer_id").where(F.col("registered_date") > F.col("start_date"))
    rows = rows.withColumn("customer", F.col("customer_id").cast("string"))
    seen = first_views_from(views, rows.select("customer", "start_date").distinct())
    gap = F.datediff(F.to_date("first_view_at"), F.col("registered_date"))
    return (rows.join(seen, ["customer", "start_date"], "left")
            .groupBy("experiment_id", "variation_id", "start_date")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count(F.when(gap.between(lo, hi), 1)).alias("converted"), F.count(F.lit(1)).alias("_rows"))
            .select("experiment_id", "variation_id", "start_date", "customers", "converted",
                    round_half_up("converted", "_rows", 4).alias("conversion_rate")))


def first_views_from(views: DataFrame, starts: DataFrame) -> DataFrame:
    """``starts`` (customer, start_date; distinct) with first_view_at, the earliest view after that day began.

    Views are first cut to one per customer and day, so a busy customer has no
    more rows to sort than there are days.
    """
    # A view at midnight sharp is not after the start of its own day.
    day = F.to_date(F.col("viewed_at") - F.expr("INTERVAL '0.000001' SECOND"))
    days = (views.groupBy(F.col("customer_id").alias("customer"), day.alias("start_date"))
            .agg(F.min("viewed_at").alias("viewed_at")))
    later = Window.partitionBy("customer").orderBy(F.desc("start_date"))  # the same day included
    return (days.withColumn("wanted", F.lit(False))
            .unionByName(starts.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
            .withColumn("first_view_at", F.min("viewed_at").over(later))
            .where("wanted").select("customer", "start_date", "first_view_at"))


def conversion_by_day(flags: DataFrame) -> DataFrame:
    """Per registration date and arm: distinct customers and row-mean conversion (3 decimals)."""
    return (flags.groupBy("registered_date", "arm")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.sum("converted").alias("_conv"), F.count(F.lit(1)).alias("_rows"))
            .select("registered_date", "arm", "customers",
                    round_half_up("_conv", "_rows", 3).alias("conversion_rate")))


def conversion_by_arm(flags: DataFrame) -> DataFrame:
    """Per arm: distinct customers, converted rows and row-mean conversion (4 decimals)."""
    return (flags.groupBy("arm")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.sum("converted").cast("bigint").alias("converted"), F.count(F.lit(1)).alias("_rows"))
            .select("arm", "customers", "converted", round_half_up("converted", "_rows", 4).alias("conversion_rate")))


def conversion_curve(flags: DataFrame, max_day: int = 14) -> DataFrame:
    """Per arm and k in 0..max_day: share of rows whose first view came within k days."""
    gap = F.col("gap_days")
    counts = [F.count(F.when((gap >= 0) & (gap <= k), 1)).alias(f"c{k}") for k in range(max_day + 1)]
    per_arm = flags.groupBy("arm").agg(F.count(F.lit(1)).alias("rows"), *counts)
    points = F.explode(F.array(*[F.struct(F.lit(k).alias("day_k"), F.col(f"c{k}").alias("converted_rows"))
                                 for k in range(max_day + 1)]))
    out = per_arm.select("arm", "rows", points.alias("_p"))
    return out.select("arm", F.col("_p.day_k").cast("int").alias("day_k"), "rows",
                      F.col("_p.converted_rows").cast("bigint").alias("converted_rows"),
                      safe_ratio(F.col("_p.converted_rows"), "rows").alias("cumulative_rate"))


def conversion_lift_interval(flags: DataFrame, z: float = Z95) -> DataFrame:
    """Treatment minus control row-mean conversion with a 95% normal interval."""
    arm = F.col("arm")
    one = flags.agg(
        F.count(F.when(arm == "control", 1)).alias("control_rows"),
        F.avg(F.when(arm == "control", F.col("converted"))).cast("double").alias("control_rate"),
        F.count(F.when(arm == "treatment", 1)).alias("treatment_rows"),
        F.avg(F.when(arm == "treatment", F.col("converted"))).cast("double").alias("treatment_rate"))
    pc, nc, pt, nt = (F.col("control_rate"), F.col("control_rows"), F.col("treatment_rate"), F.col("treatment_rows"))
    lift = pt - pc
    se = F.sqrt(F.try_divide(pc * (1 - pc), nc.cast("double")) + F.try_divide(pt * (1 - pt), nt.cast("double")))
    return one.select("control_rows", "control_rate", "treatment_rows", "treatment_rate",
                      lift.alias("lift"), (lift - F.lit(z) * se).alias("ci_low"), (lift + F.lit(z) * se).alias("ci_high"))


def decision_conflicts(decisions: DataFrame) -> DataFrame:
    """Per experiment: visitors, visitors with two or more variations, and their share."""
    per_visitor = (decisions.groupBy("experiment_id", "visitor_id")
                   .agg(F.count_distinct("variation_id").alias("variations")))
    return (per_visitor.groupBy("experiment_id")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count(F.when(F.col("variations") >= 2, 1)).alias("conflicted_visitors"))
            .withColumn("conflict_share", safe_ratio("conflicted_visitors", "visitors")))


def experiment_assignments(decisions: DataFrame) -> DataFrame:
    """One assignment per (experiment, visitor): first variation, first time, variation and decision counts."""
    out = decisions.groupBy("experiment_id", "visitor_id").agg(
        F.min(F.struct("decided_at", "variation_id")).alias("_first"),
        F.count_distinct("variation_id").alias("variations"),
        F.count_distinct("variation_id", "decided_at").alias("decisions"))
    return out.select("experiment_id", "visitor_id",
                      F.col("_first.variation_id").alias("first_variation_id"),
                      F.col("_first.decided_at").alias("first_decided_at"),
                      "variations", "decisions")


def registration_channel_daily(app_users: DataFrame) -> DataFrame:
    """Per registration date and normalised channel: accounts and distinct customers."""
    ch = F.lower(F.trim(F.col("channel"), F.lit(WHITE_SPACE)))
    ch = F.when(ch != "", ch)
    return (app_users.groupBy(F.to_date("created_at").alias("registered_date"), ch.alias("channel"))
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_distinct("customer_id").alias("customers")))
