"""Lifecycle-email experiment: did test campaigns beat control?

The readout links qualified seller inputs to experiment email sends by exact
email text, then to clicks (by message), leads (by input) and offer views
that happened at or after the send.  It reports per send date and arm, and
sums those daily rows per arm.

The metric counts rows of one-to-many joins: a send with two clicks and
three later offer views counts an input's assessment six times.  That fan-out
is computed as a weight of each send instead of materialising the product:
``max(1, clicks)`` times the sum, over the leads of the recipient's held
inputs, of ``max(1, later offer views)`` (1 for an input without a lead).
Distinct counts are unaffected by fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import (
    Z95,
    hours_between, normal_interval, round_half_up, safe_ratio, ts_lit, chi_square_1df_pvalue,
)
from growthlens.operators.quantiles import exact_quantiles
from growthlens.operators.timelines import totals_over_time
from growthlens.sources.dedup import first_arrival

SEND = "emailSend"
CLICK = "emailClick"


def arm_label(campaign: Column, control_ids: Sequence[int], test_ids: Sequence[int],
              control_label: str, test_label: str) -> Column:
    """Arm of a campaign id; NULL for campaigns outside the experiment."""
    return (F.when(campaign.isin(list(control_ids)), F.lit(control_label))
            .when(campaign.isin(list(test_ids)), F.lit(test_label)))


def qualified_input_flags(inputs: DataFrame, leads: DataFrame, assessments: DataFrame,
                          product: str) -> DataFrame:
    """Inputs with an email that were offered ``product``, flagged by a held assessment.

    ``held`` is 1 when some lead of the input has a flip with an assessment
    completed either way (assisted or self-serve), whatever the timing.
    """
    base = (inputs
            .where(F.col("email").isNotNull() & F.array_contains(F.col("products"), product))
            .select("email", "input_id", "address_token", "created_at"))
    completed = (assessments
                 .where(F.col("assisted_completed_at").isNotNull() | F.col("self_completed_at").isNotNull())
                 .select("flip_id"))
    held_inputs = (leads.where(F.col("flip_id").isNotNull()).select("input_id", "flip_id")
                   .join(completed, "flip_id", "left_semi")
                   .select("input_id").distinct()
                   .withColumn("held", F.lit(1).cast("bigint")))
    return (base.join(held_inputs, "input_id", "left")
            .select("email", "input_id", "address_token", "created_at",
                    F.coalesce(F.col("held"), F.lit(0).cast("bigint")).alias("held")))


def canonical_events(email_events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest-arriving copy (event fields only).

    Exports can reuse an event_id; the first delivery is the event of record,
    so filters on event type or campaign apply after this choice.
    """
    return first_arrival(email_events, columns=["event_id", "message_id", "email", "campaign_id",
                                                "event_name", "created_at"])


def experiment_sends(email_events: DataFrame, control_ids: Sequence[int], test_ids: Sequence[int],
                     start, control_label: str = "control campaigns",
                     test_label: str = "test campaigns") -> DataFrame:
    """Experiment send rows at or after ``start`` with ``arm``.

    Pass raw events to count every send row (distinct counts then treat
    repeated event ids once), or ``canonical_events(...)`` to use one copy
    per event id.
    """
    ids = list(control_ids) + list(test_ids)
    sends = (email_events
             .where((F.col("event_name") == SEND) & F.col("campaign_id").isin(ids)
                    & (F.col("created_at") >= ts_lit(start)))
             .select("event_id", "message_id", "email", "campaign_id", "created_at"))
    return sends.withColumn("arm", arm_label(F.col("campaign_id"), control_ids, test_ids,
                                             control_label, test_label))


def clicks_per_message(email_events: DataFrame) -> DataFrame:
    """``(message_id, clicks)``: distinct click events per message."""
    return (email_events.where(F.col("event_name") == CLICK)
            .groupBy("message_id").agg(F.count_distinct("event_id").alias("clicks")))


def flagged_sends(flags: DataFrame, sends: DataFrame, email_events: DataFrame, leads: DataFrame,
                  offers: DataFrame) -> DataFrame:
    """One row per send to the email of a qualified input, with click and offer facts.

    Columns: email, message_id, sent_at, arm, clicks, held_rows (rows that the
    joins to held inputs, their leads and later offer views would produce) and
    has_offer (some lead has an offer viewed at or after the send).
    """
    lead_counts = leads.groupBy("input_id").agg(F.count(F.lit(1)).alias("leads"))
    recipients = (flags.join(lead_counts, "input_id", "left").groupBy("email")
                  .agg(F.sum(F.col("held") * F.coalesce(F.col("leads"), F.lit(1))).alias("lead_rows")))
    # A lead makes one row without later views, and one for each of them: all but its latest view add a row.
    viewed = offers.where(F.col("viewed_at").isNotNull()).select("lead_id", "viewed_at", F.lit(1).alias("weight"))
    latest = viewed.groupBy("lead_id").agg(F.max("viewed_at").alias("viewed_at")).withColumn("weight", F.lit(-1))
    views = (flags.select("email", "input_id", "held").join(leads.select("input_id", "lead_id"), "input_id")
             .join(viewed.unionByName(latest), "lead_id")
             .select("email", "viewed_at", (F.col("held") * F.col("weight")).alias("weight")))
    sent = sends.select("message_id", "email", F.col("created_at").alias("sent_at"), "arm").join(recipients, "email")
    return (with_later_views(sent, views).join(clicks_per_message(email_events), "message_id", "left")
            .select("email", "message_id", "sent_at", "arm", F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks"),
                    (F.col("lead_rows") + F.col("later_weight")).alias("held_rows"),
                    F.col("next_view").isNotNull().alias("has_offer")))


def with_later_views(sends: DataFrame, views: DataFrame) -> DataFrame:
    """``sends`` (email, sent_at, ...) with what their recipients viewed at or after ``sent_at``.

    ``views`` holds email, viewed_at and weight.  Adds next_view, the earliest
    such time, and later_weight, the sum of the weights.  The work grows with
    sends plus views and not with their product.
    """
    timeline = (sends.withColumn("at", F.col("sent_at"))
                .unionByName(views.withColumn("at", F.col("viewed_at")), allowMissingColumns=True))
    totals = {"next_view": ("min", "viewed_at"), "later_weight": ("sum", "weight")}
    return (totals_over_time(timeline, "email", "at", totals, F.col("sent_at").isNotNull())
            .select(*sends.columns, "next_view", "later_weight"))


def email_experiment_daily(flagged: DataFrame) -> DataFrame:
    """Per send date and arm: sent, clicked, ctr, offer_viewers, held, recipients, held_rate."""
    daily = (flagged.withColumn("sent_date", F.to_date("sent_at"))
             .groupBy("sent_date", "arm")
             .agg(F.count_distinct("message_id").alias("sent"),
                  F.count_distinct(F.when(F.col("clicks") > 0, F.col("message_id"))).alias("clicked"),
                  F.count_distinct(F.when(F.col("has_offer"), F.col("email"))).alias("offer_viewers"),
                  F.sum(F.greatest(F.col("clicks"), F.lit(1)) * F.col("held_rows")).cast("bigint").alias("held"),
                  F.count_distinct("email").alias("recipients")))
    return daily.select(
        "sent_date", "arm", "sent", "clicked",
        round_half_up("clicked", "sent", 4).alias("ctr"),
        "offer_viewers", "held", "recipients",
        safe_ratio("held", "recipients").alias("held_rate"))


def email_experiment_readout(daily: DataFrame) -> DataFrame:
    """Per arm: sums of the daily rows with click and held rates (4 decimals).

    ``recipient_days`` adds daily distinct recipients, so a recipient counts
    once per send date; ``vas_held`` keeps the daily fan-out, so
    ``va_held_rate`` can exceed 1.
    """
    agg = daily.groupBy("arm").agg(
        F.sum("sent").cast("bigint").alias("emails_sent"),
        F.sum("clicked").cast("bigint").alias("emails_clicked"),
        F.sum("held").cast("bigint").alias("vas_held"),
        F.sum("recipients").cast("bigint").alias("recipient_days"))
    return agg.select(
        "arm", "emails_sent", "emails_clicked",
        round_half_up("emails_clicked", "emails_sent", 4).alias("email_ctr"),
        "vas_held", "recipient_days",
        round_half_up("vas_held", "recipient_days", 4).alias("va_held_rate"))


def held_intervals_by_arm(flagged: DataFrame, z: float = Z95) -> DataFrame:
    """Per arm: assessments held per recipient-day, with a 95% interval from their spread."""
    days = (flagged.groupBy("arm", F.to_date("sent_at").alias("sent_date"), "email")
            .agg(F.sum(F.greatest(F.col("clicks"), F.lit(1)) * F.col("held_rows")).alias("held")))
    arms = days.groupBy("arm").agg(F.count(F.lit(1)).alias("recipient_days"), F.sum("held").cast("bigint").alias("held"),
                                   F.stddev_samp("held").alias("spread"))
    rate = safe_ratio("held", "recipient_days")
    half = F.lit(z) * F.col("spread") / F.sqrt("recipient_days")
    return arms.select("arm", "recipient_days", "held", rate.alias("held_rate"), (rate - half).alias("ci_low"),
                       (rate + half).alias("ci_high"))


def repeat_offer_views(flags: DataFrame, sends: DataFrame, leads: DataFrame, offers: DataFrame) -> DataFrame:
    """Per arm: qualified recipients, and how many viewed one offer, or several, after their first email there."""
    recipients = (sends.join(flags.select("email"), "email", "left_semi")
                  .groupBy("arm", "email").agg(F.min("created_at").alias("first_send")))
    viewed = (flags.select("email", "input_id").join(leads.select("input_id", "lead_id"), "input_id")
              .join(offers.where(F.col("viewed_at").isNotNull()).select("lead_id", "offer_id", "viewed_at"), "lead_id")
              .groupBy("email", "offer_id").agg(F.max("viewed_at").alias("viewed_at")))
    views = (recipients.join(viewed, "email", "left").groupBy("arm", "email")
             .agg(F.count(F.when(F.col("viewed_at") >= F.col("first_send"), 1)).alias("views")))
    return (views.groupBy("arm")
            .agg(F.count(F.lit(1)).alias("recipients"), F.count(F.when(F.col("views") >= 1, 1)).alias("viewers"),
                 F.count(F.when(F.col("views") >= 2, 1)).alias("repeat_viewers"))
            .withColumn("repeat_view_rate", round_half_up("repeat_viewers", "recipients", 4)))


def daily_clicks(flags: DataFrame, sends: DataFrame, email_events: DataFrame) -> DataFrame:
    """Per send date and arm: messages sent to qualified inputs' emails, and how many of them were clicked."""
    clicked = email_events.where(F.col("event_name") == CLICK).select("message_id").distinct().withColumn("clicked", F.lit(True))
    return (sends.join(flags.select("email"), "email", "left_semi").join(clicked, "message_id", "left")
            .groupBy(F.to_date("created_at").alias("sent_date"), "arm")
            .agg(F.count_distinct("message_id").alias("sent"), F.count_distinct(F.when(F.col("clicked"), F.col("message_id"))).alias("clicked")))


def daily_click_intervals(daily: DataFrame) -> DataFrame:
    """Per send date and arm: unrounded click rate with a 95% normal interval."""
    ctr = safe_ratio("clicked", "sent")
    low, high = normal_interval(F.col("ctr"), F.col("sent"))
    return (daily.select("sent_date", "arm", "sent", "clicked", ctr.alias("ctr"))
            .select("sent_date", "arm", "sent", "clicked", "ctr", low.alias("ci_low"), high.alias("ci_high")))


def campaign_send_counts(email_events: DataFrame, campaign_ids: Sequence[int], since) -> DataFrame:
    """Per experiment campaign (as text): distinct sends and first send date since ``since``."""
    sends = email_events.where((F.col("event_name") == SEND) & F.col("campaign_id").isin(list(campaign_ids))
                               & (F.col("created_at") >= ts_lit(since)))
    return (sends.groupBy("campaign_id")
            .agg(F.count_distinct("event_id").alias("sends"),
                 F.to_date(F.min("created_at")).alias("first_send_date"))
            .select(F.col("campaign_id").cast("string").alias("campaign_id"), "sends", "first_send_date"))


def arm_balance(sends: DataFrame) -> DataFrame:
    """Split check: per arm, first send date and distinct sends, smallest arm first."""
    return (sends.groupBy("arm")
            .agg(F.to_date(F.min("created_at")).alias("first_send_date"),
                 F.count_distinct("event_id").alias("sends"))
            .orderBy(F.col("sends").asc(), F.col("arm").asc()))


def recipient_arm_overlap(sends: DataFrame, control_label: str = "control campaigns",
                          test_label: str = "test campaigns") -> DataFrame:
    """Recipients with sends in both arms, with distinct messages per arm."""
    per_email = sends.groupBy("email").agg(
        F.count_distinct(F.when(F.col("arm") == control_label, F.col("message_id"))).alias("control_sends"),
        F.count_distinct(F.when(F.col("arm") == test_label, F.col("message_id"))).alias("test_sends"),
        F.min("created_at").alias("first_send_at"))
    return per_email.where((F.col("control_sends") > 0) & (F.col("test_sends") > 0))


def arm_click_intervals(sends: DataFrame, email_events: DataFrame) -> DataFrame:
    """Per arm: messages sent, messages clicked at any time, ctr and its 95% interval."""
    clicked = (email_events.where(F.col("event_name") == CLICK).select("message_id").distinct()
               .withColumn("was_clicked", F.lit(True)))
    per_arm = (sends.select("arm", "message_id").join(clicked, "message_id", "left")
               .groupBy("arm")
               .agg(F.count_distinct("message_id").alias("sent"),
                    F.count_distinct(F.when(F.col("was_clicked"), F.col("message_id"))).alias("clicked")))
    ctr = safe_ratio("clicked", "sent")
    low, high = normal_interval(F.col("ctr"), F.col("sent"))
    return (per_arm.select("arm", "sent", "clicked", ctr.alias("ctr"))
            .select("arm", "sent", "clicked", "ctr", low.alias("ci_low"), high.alias("ci_high")))


def first_send_per_email(sends: DataFrame, control_label: str = "control campaigns") -> DataFrame:
    """Per recipient email: time and arm of its earliest experiment send (ties: control)."""
    first = sends.groupBy("email").agg(
        F.min(F.struct(F.col("created_at"),
                       F.when(F.col("arm") == control_label, 0).otherwise(1).alias("arm_rank"),
                       F.col("arm"))).alias("_first"))
    return first.select("email", F.col("_first.created_at").alias("first_send_at"),
                        F.col("_first.arm").alias("arm"))


def sample_ratio_check(sends: DataFrame, control_label: str = "control campaigns",
                       test_label: str = "test campaigns") -> DataFrame:
    """Chi-square test that recipients split 50/50 between the arms."""
    first = first_send_per_email(sends, control_label)
    counts = first.agg(
        F.count(F.when(F.col("arm") == control_label, 1)).alias("control_recipients"),
        F.count(F.when(F.col("arm") == test_label, 1)).alias("test_recipients"))
    c, t = F.col("control_recipients"), F.col("test_recipients")
    stat = F.try_divide(F.pow(c - t, 2), (c + t).cast("double"))
    return (counts.select("control_recipients", "test_recipients", stat.alias("chi_square"))
            .withColumn("p_value", chi_square_1df_pvalue(F.col("chi_square"))))


def nearest_offer_view_after_send(flags: DataFrame, sends: DataFrame, leads: DataFrame,
                                  offers: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per send message: the first offer view by the recipient within ``horizon_days``.

    Offers are those of leads of any qualified input carrying the recipient's
    email.  A view counts when ``sent_at <= viewed_at < sent_at + horizon``.
    """
    emails = flags.select("email").distinct()
    per_message = (sends.join(emails, "email", "left_semi")
                   .groupBy("message_id")
                   .agg(F.min(F.struct("created_at", "arm", "email")).alias("_s"))
                   .select("message_id", F.col("_s.arm").alias("arm"), F.col("_s.email").alias("email"),
                           F.col("_s.created_at").alias("sent_at")))
    views = (flags.select("email", "input_id")
             .join(leads.select("input_id", "lead_id"), "input_id")
             .join(offers.where(F.col("viewed_at").isNotNull()).select("lead_id", "viewed_at"), "lead_id")
             .select("email", "viewed_at", F.lit(1).alias("weight")))
    in_time = F.col("next_view") < F.col("sent_at") + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return (with_later_views(per_message, views).withColumn("first_view_at", F.when(in_time, F.col("next_view")))
            .select("message_id", "arm", "email", "sent_at", "first_view_at",
                    hours_between("sent_at", "first_view_at").alias("hours_to_view")))


def email_to_assessment_lag(flags: DataFrame, sends: DataFrame, leads: DataFrame,
                            assessments: DataFrame, control_label: str = "control campaigns") -> DataFrame:
    """Per arm: emailed qualified inputs, how many held an assessment after the first send,
    and the exact median lag in days."""
    first = first_send_per_email(sends, control_label)
    inputs = flags.select("input_id", "email").join(first, "email")
    held = (leads.where(F.col("flip_id").isNotNull()).select("input_id", "flip_id")
            .join(assessments.select("flip_id", F.least("assisted_completed_at", "self_completed_at")
                                     .alias("done_at")).where(F.col("done_at").isNotNull()), "flip_id")
            .groupBy("input_id").agg(F.min("done_at").alias("held_at")))
    rows = (inputs.join(held, "input_id", "left")
            .withColumn("after", F.col("held_at") >= F.col("first_send_at"))
            .withColumn("lag_days", F.when(F.col("after"),
                                           F.timestamp_diff("MICROSECOND", F.col("first_send_at"),
                                                            F.col("held_at")) / F.lit(86_400_000_000.0))))
    counts = rows.groupBy("arm").agg(F.count_distinct("input_id").alias("inputs"),
                                     F.count_distinct(F.when(F.col("after"), F.col("input_id"))).alias("held_after"))
    med = exact_quantiles(rows.where(F.col("after")), ["arm"], "lag_days", medians=["median_lag_days"])
    return counts.join(med, "arm", "left").select("arm", "inputs", "held_after", "median_lag_days")
