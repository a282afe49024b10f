"""Email engagement beyond the experiment: per-campaign funnels, click latency,
send frequency, heavy-hitter inboxes, sampling and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import minutes_between, round_half_up, week_start
from growthlens.operators.journey import held_times
from growthlens.operators.quantiles import exact_quantiles
from growthlens.sources.dedup import first_arrival

SEND, OPEN, CLICK, BOUNCE, UNSUBSCRIBE = (
    "emailSend", "emailOpen", "emailClick", "emailBounce", "emailUnSubscribe")


def message_sends(email_events: DataFrame) -> DataFrame:
    """Per message with a send: ``send_at`` (earliest send) and that send's campaign."""
    first = (email_events.where(F.col("event_name") == SEND)
             .groupBy("message_id")
             .agg(F.min(F.struct("created_at", "campaign_id")).alias("_s")))
    return first.select("message_id", F.col("_s.created_at").alias("send_at"),
                        F.col("_s.campaign_id").alias("campaign_id"))


def suppression_list(email_events: DataFrame, inputs: DataFrame, leads: DataFrame, assessments: DataFrame) -> DataFrame:
    """Addresses that unsubscribed or held an assessment, since when, and the sends they still got.

    ``email_events`` has one row per event.  Addresses are compared in lower
    case, without surrounding spaces, tabs and line breaks.
    """
    address = F.lower(F.trim(F.col("email"), F.lit(" \t\r\n")))
    events = email_events.select(address.alias("email"), "message_id", "event_name", "created_at").where("email != ''")
    left = (events.where(F.col("event_name") == UNSUBSCRIBE)
            .groupBy("email").agg(F.min("created_at").alias("unsubscribed_at")))
    held = (inputs.select(address.alias("email"), "input_id").where("email != ''")
            .join(held_times(leads, assessments), "input_id").groupBy("email").agg(F.min("held_at").alias("held_at")))
    listed = (left.join(held, "email", "full")
              .withColumn("suppressed_since", F.least("unsubscribed_at", "held_at")))
    sends = (events.where(F.col("event_name") == SEND).join(listed.select("email", "suppressed_since"), "email")
             .where(F.col("created_at") > F.col("suppressed_since"))
             .groupBy("email").agg(F.count_distinct("message_id").alias("sends_since")))
    return (listed.join(sends, "email", "left")
            .select("email", "unsubscribed_at", "held_at", "suppressed_since",
                    F.coalesce("sends_since", F.lit(0).cast("bigint")).alias("sends_since")))


def campaign_daily_engagement(email_events: DataFrame) -> DataFrame:
    """Per campaign and send date: messages sent, opened, clicked, bounced, unsubscribed."""
    kinds = {"opened": OPEN, "clicked": CLICK, "bounced": BOUNCE, "unsubscribed": UNSUBSCRIBE}
    reactions = (email_events.where(F.col("event_name").isin(list(kinds.values())))
                 .groupBy("message_id")
                 .agg(*[F.max(F.col("event_name") == v).alias(k) for k, v in kinds.items()]))
    msgs = message_sends(email_events).join(reactions, "message_id", "left")
    out = (msgs.groupBy("campaign_id", F.to_date("send_at").alias("send_date"))
           .agg(F.count(F.lit(1)).alias("sends"),
                *[F.count(F.when(F.col(k), 1)).alias(k) for k in kinds]))
    return out.select("campaign_id", "send_date", "sends", *kinds,
                      round_half_up("clicked", "sends", 4).alias("click_rate"))


def click_latencies(email_events: DataFrame) -> DataFrame:
    """Per clicked message: campaign and minutes from send to the first click at or after it."""
    sends = message_sends(email_events)
    clicks = email_events.where(F.col("event_name") == CLICK).select("message_id", F.col("created_at").alias("click_at"))
    first_click = (sends.join(clicks, "message_id")
                   .where(F.col("click_at") >= F.col("send_at"))
                   .groupBy("message_id", "campaign_id", "send_at")
                   .agg(F.min("click_at").alias("click_at")))
    return first_click.select("message_id", "campaign_id",
                              minutes_between("send_at", "click_at").alias("latency_minutes"))


def email_click_latency(email_events: DataFrame) -> DataFrame:
    """Per campaign: clicked messages, exact median and nearest-rank 90th percentile minutes."""
    lat = click_latencies(email_events)
    return exact_quantiles(lat, ["campaign_id"], "latency_minutes", medians=["p50_minutes"],
                           nearest_ranks={"p90_minutes": 0.9}, count_col="clicked_messages") \
        .select("campaign_id", "clicked_messages", "p50_minutes", "p90_minutes")


def approx_click_latency_quantiles(email_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per campaign: exact clicked-message count and approximate p50 / p90 minutes.

    Uses Spark's mergeable quantile sketch, so a campaign's values are
    summarised map-side and never gathered in one task.  The rank error is
    ``1 / accuracy`` of the campaign's count; every reported value is one of
    the campaign's latencies.
    """
    lat = click_latencies(email_events)
    out = lat.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicked_messages"),
        F.percentile_approx("latency_minutes", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("campaign_id", "clicked_messages",
                      F.col("_q")[0].cast("double").alias("p50_minutes"),
                      F.col("_q")[1].cast("double").alias("p90_minutes"))


def recipient_weekly_send_frequency(email_events: DataFrame) -> DataFrame:
    """Per week and send-count bucket ('1', '2-3', '4-7', '8+'): recipients and their sends."""
    sends = email_events.where(F.col("event_name") == SEND)
    per_email = (sends.groupBy(week_start("created_at").alias("week_start"), "email")
                 .agg(F.count_distinct("message_id").alias("sends")))
    n = F.col("sends")
    bucket = (F.when(n == 1, "1").when(n <= 3, "2-3").when(n <= 7, "4-7").otherwise("8+"))
    return (per_email.withColumn("bucket", bucket)
            .groupBy("week_start", "bucket")
            .agg(F.count(F.lit(1)).alias("recipients"), F.sum("sends").cast("bigint").alias("sends")))


def frequent_recipients(email_events: DataFrame, share: float = 0.005) -> DataFrame:
    """Recipients holding at least ``share`` of all distinct send events.

    Counts are exact: a grouped count with map-side combining, and at most
    ``1 / share`` rows can pass, so the result is small by construction.
    The total is a scalar subquery over the same sends.
    """
    sends = email_events.where(F.col("event_name") == SEND).select("event_id", "email")
    total = sends.agg(F.count_distinct("event_id")).scalar()
    per_email = sends.groupBy("email").agg(F.count_distinct("event_id").alias("n"))
    return (per_email.where(F.col("n") >= F.lit(share) * total)
            .select("email", F.col("n").cast("double").alias("sends_estimate")))


def approx_campaign_recipients(email_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per campaign: exact distinct sends and a HyperLogLog++ estimate of distinct recipients.

    The two are counted apart: in one aggregate, the exact count would group
    by event first and keep a sketch of several kilobytes for each event.
    """
    sends = email_events.where(F.col("event_name") == SEND)
    counts = sends.groupBy("campaign_id").agg(F.count_distinct("event_id").alias("sends"))
    recipients = sends.groupBy(F.col("campaign_id").alias("campaign")).agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("recipients_estimate"))
    return (counts.join(recipients, F.col("campaign_id").eqNullSafe(F.col("campaign")))
            .select("campaign_id", "sends", "recipients_estimate"))


def message_sample(email_events: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Keep whole messages with probability ``fraction``, chosen by a seeded hash of message_id.

    The choice depends only on the message id and the seed, so a rerun with
    the same seed returns the same sample, and it needs no shuffle.  Each
    kept event appears once (its earliest arrival).
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("message_id")), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return first_arrival(email_events.where(keep))
