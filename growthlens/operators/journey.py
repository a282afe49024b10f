"""The seller journey: each address input with the times of its milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.operators.email_experiment import CLICK, SEND
from growthlens.operators.timelines import next_times, totals_over_time


def completed_at() -> F.Column:
    """When an assessment was completed, assisted or self-serve, whichever came first."""
    return F.least("assisted_completed_at", "self_completed_at")


def held_times(leads: DataFrame, assessments: DataFrame) -> DataFrame:
    """``(input_id, held_at)``: the earliest completed assessment of each input's leads."""
    flips = (assessments.where(F.col("flip_id").isNotNull() & completed_at().isNotNull())
             .groupBy("flip_id").agg(F.min(completed_at()).alias("held_at")))
    return leads.join(flips, "flip_id").groupBy("input_id").agg(F.min("held_at").alias("held_at"))


def last_sends_before(moments: DataFrame, sends: DataFrame) -> DataFrame:
    """``moments`` (email, created_at; distinct) with last_send_at, the latest send not after each."""
    timeline = (moments.withColumn("sent_at", F.lit(None).cast("timestamp_ntz"))
                .unionByName(sends.select("email", "created_at", F.col("created_at").alias("sent_at"))))
    return (totals_over_time(timeline, "email", "created_at", {"last_send_at": ("max", "sent_at")}, F.col("sent_at").isNull(), later=False)
            .select("email", "created_at", "last_send_at"))


def seller_journey(inputs: DataFrame, leads: DataFrame, assessments: DataFrame, offers: DataFrame,
                   email_events: DataFrame, app_users: DataFrame, views: DataFrame) -> DataFrame:
    """One row per input with the times of its email, lead, assessment, offer, registration and listing view.

    ``email_events`` has one row per event, ``views`` are unified listing views.
    All but the last send may precede the input; what never happened is NULL.
    """
    offer_times = offers.groupBy("lead_id").agg(F.min("created_at").alias("offered"), F.min("viewed_at").alias("viewed"))
    lead_times = (leads.join(offer_times, "lead_id", "left").groupBy("input_id")
                  .agg(F.min("created_at").alias("first_lead_at"), F.min("offered").alias("first_offer_at"),
                       F.min("viewed").alias("first_offer_view_at")))
    sends = email_events.where(F.col("event_name") == SEND)
    moments = inputs.where(F.col("email").isNotNull()).select("email", "created_at").distinct()
    registered = app_users.groupBy("customer_id").agg(F.min("created_at").alias("registered_at"))
    first_views = (views.groupBy(F.col("customer_id").alias("viewer"))
                   .agg(F.min("viewed_at").alias("first_listing_view_at")))
    return (inputs.join(last_sends_before(moments, sends), ["email", "created_at"], "left")
            .join(lead_times, "input_id", "left")
            .join(held_times(leads, assessments), "input_id", "left")
            .join(registered, "customer_id", "left")
            .join(first_views, F.col("customer_id").cast("string") == F.col("viewer"), "left")
            .select("input_id", "customer_id", "market_code", "created_at", "qualified_at", "last_send_at",
                    "first_lead_at", "held_at", "first_offer_at", "first_offer_view_at", "registered_at",
                    "first_listing_view_at"))


def email_journeys(events: DataFrame, inputs: DataFrame, leads: DataFrame, offers: DataFrame, assessments: DataFrame,
                   days: int = 30) -> DataFrame:
    """Per message sent: the times of its click, offer view and completed assessment, in this order.

    Each step is the first one at or after the step before it and within
    ``days`` of the send; after a missing step there are no others.
    ``events`` has one row per email event.
    """
    first = F.min(F.struct("created_at", "campaign_id", "email")).alias("s")
    sends = (events.where(F.col("event_name") == SEND).groupBy("message_id").agg(first)
             .select("message_id", "s.campaign_id", "s.email", F.col("s.created_at").alias("sent_at")))
    clicks = (events.where(F.col("event_name") == CLICK).select("message_id", "created_at")
              .join(sends.select("message_id", "sent_at"), "message_id")
              .where((F.col("created_at") >= F.col("sent_at")) & (F.col("created_at") < F.col("sent_at") + F.make_dt_interval(F.lit(days))))
              .groupBy("message_id").agg(F.min("created_at").alias("clicked_at")))
    sold = inputs.where(F.col("email").isNotNull()).select("email", "input_id").join(leads, "input_id").select("email", "lead_id", "flip_id")
    views = sold.join(offers, "lead_id").select("email", "viewed_at")
    times = F.explode(F.array("assisted_completed_at", "self_completed_at")).alias("done_at")
    held = sold.join(assessments.select("flip_id", times).where(F.col("done_at").isNotNull()), "flip_id").select("email", "done_at")

    # Only clicked messages have further steps.
    journeys = sends.join(clicks, "message_id")
    for step, source, event_at, name in (("clicked_at", views, "viewed_at", "offer_viewed_at"), ("offer_viewed_at", held, "done_at", "held_at")):
        journeys = next_times(journeys, "email", step, source, event_at, name)
        journeys = journeys.withColumn(name, F.when(F.col(name) < F.col("sent_at") + F.make_dt_interval(F.lit(days)), F.col(name)))
    return (sends.join(journeys.select("message_id", "clicked_at", "offer_viewed_at", "held_at"), "message_id", "left")
            .select("message_id", "campaign_id", "email", "sent_at", "clicked_at", "offer_viewed_at", "held_at"))
