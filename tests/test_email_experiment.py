"""Email experiment: a hand-worked fan-out case and the weighted fan-out against the plain join."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from growthlens.operators import email_experiment as ee
from tests.rows import frame, ts

CONTROL, TEST = [1], [2]


def _case(spark):
    # Made-up inputs, emails and events for the test.  i1 qualifies with two
    # completed assessments and two later offer views; i2 qualifies with
    # none; i3 has no email; i4 lacks the product.
    inputs = frame(spark, "seller_inputs", [
        {"input_id": "i1", "email": "a", "products": ["SELL_DIRECT"], "created_at": ts("2024-01-01 00:00")},
        {"input_id": "i2", "email": "b", "products": ["SELL_DIRECT", "SELL_DIRECT"], "created_at": ts("2024-01-01 00:00")},
        {"input_id": "i3", "email": None, "products": ["SELL_DIRECT"], "created_at": ts("2024-01-01 00:00")},
        {"input_id": "i4", "email": "c", "products": ["OTHER"], "created_at": ts("2024-01-01 00:00")},
    ])
    leads = frame(spark, "leads", [
        {"lead_id": 1, "input_id": "i1", "flip_id": 10}, {"lead_id": 2, "input_id": "i2", "flip_id": 20},
        {"lead_id": 3, "input_id": "i3", "flip_id": 30}, {"lead_id": 4, "input_id": "i4", "flip_id": 40},
    ])
    assessments = frame(spark, "assessments", [
        {"assessment_id": 1, "flip_id": 10, "assisted_completed_at": ts("2024-01-02 00:00")},
        {"assessment_id": 2, "flip_id": 10, "self_completed_at": ts("2024-01-03 00:00")},
        {"assessment_id": 3, "flip_id": 20},
    ])
    offers = frame(spark, "seller_offers", [
        {"offer_id": 1, "lead_id": 1, "viewed_at": ts("2024-01-08 10:00")},
        {"offer_id": 2, "lead_id": 1, "viewed_at": ts("2024-01-10 10:00")},
    ])
    ev = []

    def add(eid, msg, email, camp, name, when):
        ev.append({"event_id": eid, "message_id": msg, "email": email, "campaign_id": camp, "event_name": name,
                   "created_at": ts(when), "received_at": ts(when)})

    add("e1", "m1", "a", 1, "emailSend", "2024-01-08 09:00")
    add("e2", "m1", "a", 1, "emailClick", "2024-01-08 09:30")
    add("e3", "m1", "a", 1, "emailClick", "2024-01-08 09:40")
    add("e4", "m2", "a", 1, "emailSend", "2024-01-09 09:00")
    add("e5", "m3", "b", 2, "emailSend", "2024-01-08 09:00")
    add("e6", "m4", "c", 2, "emailSend", "2024-01-08 09:00")
    events = frame(spark, "email_events", ev)
    return inputs, leads, assessments, offers, events


def test_hand_worked_daily_and_readout(spark):
    inputs, leads, assessments, offers, events = _case(spark)
    flags = ee.qualified_input_flags(inputs, leads, assessments, "SELL_DIRECT")
    assert sorted((r.input_id, r.held) for r in flags.collect()) == [("i1", 1), ("i2", 0)]
    sends = ee.experiment_sends(ee.canonical_events(events), CONTROL, TEST, "2024-01-08", "control", "test")
    daily = ee.email_experiment_daily(ee.flagged_sends(flags, sends, events, leads, offers))
    got = {(str(r.sent_date), r.arm): (r.sent, r.clicked, r.ctr, r.offer_viewers, r.held, r.recipients, r.held_rate)
           for r in daily.collect()}
    assert got == {
        ("2024-01-08", "control"): (1, 1, 1.0, 1, 4, 1, 4.0),
        ("2024-01-09", "control"): (1, 0, 0.0, 1, 1, 1, 1.0),
        ("2024-01-08", "test"): (1, 0, 0.0, 0, 0, 1, 0.0),
    }
    readout = {r.arm: tuple(r)[1:] for r in ee.email_experiment_readout(daily).collect()}
    assert readout == {"control": (2, 1, 0.5, 5, 2, 2.5), "test": (1, 0, 0.0, 0, 1, 0.0)}


def test_weighted_fanout_equals_plain_join(spark):
    """Sum of held over the literal one-to-many join equals the weighted sum."""
    rnd = random.Random(5)
    inputs, leads, offers, ev = [], [], [], []
    n_lead = n_offer = 0
    for i in range(40):
        email = f"user{rnd.randrange(12)}"  # made-up addresses, shared by several inputs
        inputs.append({"input_id": f"i{i}", "email": email, "products": ["SELL_DIRECT"],
                       "created_at": ts("2024-01-01 00:00")})
        for _ in range(rnd.randrange(3)):
            n_lead += 1
            leads.append({"lead_id": n_lead, "input_id": f"i{i}", "flip_id": n_lead})
            for _ in range(rnd.randrange(4)):
                n_offer += 1
                day = rnd.randrange(1, 20)
                offers.append({"offer_id": n_offer, "lead_id": n_lead,
                               "viewed_at": ts(f"2024-01-{day:02d} 12:00") if rnd.random() < 0.8 else None})
    for m in range(60):
        email = f"user{rnd.randrange(12)}"
        day = rnd.randrange(1, 20)
        when = f"2024-01-{day:02d} 09:00"
        ev.append({"event_id": f"s{m}", "message_id": f"m{m}", "email": email, "campaign_id": rnd.choice([1, 2]),
                   "event_name": "emailSend", "created_at": ts(when), "received_at": ts(when)})
        for c in range(rnd.randrange(3)):
            ev.append({"event_id": f"c{m}-{c}", "message_id": f"m{m}", "email": email, "campaign_id": 1,
                       "event_name": "emailClick", "created_at": ts(when), "received_at": ts(when)})
    inputs_df = frame(spark, "seller_inputs", inputs)
    leads_df = frame(spark, "leads", leads)
    offers_df = frame(spark, "seller_offers", offers)
    events_df = frame(spark, "email_events", ev)
    assessments_df = frame(spark, "assessments", [
        {"assessment_id": k, "flip_id": k, "assisted_completed_at": ts("2024-01-05 00:00")}
        for k in range(1, n_lead + 1, 2)])
    flags = ee.qualified_input_flags(inputs_df, leads_df, assessments_df, "SELL_DIRECT")
    sends = ee.experiment_sends(events_df, CONTROL, TEST, "2024-01-01", "control", "test")
    daily = ee.email_experiment_daily(ee.flagged_sends(flags, sends, events_df, leads_df, offers_df))
    got = {(r.sent_date, r.arm): (r.held, r.offer_viewers) for r in daily.collect()}

    s = sends.alias("s")
    plain = (flags.alias("f").join(s, F.col("f.email") == F.col("s.email"))
             .join(events_df.where("event_name = 'emailClick'").alias("c"),
                   F.col("c.message_id") == F.col("s.message_id"), "left")
             .join(leads_df.alias("l"), F.col("l.input_id") == F.col("f.input_id"), "left")
             .join(offers_df.alias("o"), (F.col("o.lead_id") == F.col("l.lead_id"))
                   & (F.col("o.viewed_at") >= F.col("s.created_at")), "left")
             .groupBy(F.to_date("s.created_at").alias("d"), F.col("s.arm").alias("arm"))
             .agg(F.sum("f.held").alias("held"),
                  F.count_distinct(F.when(F.col("o.viewed_at").isNotNull(), F.col("f.email"))).alias("viewers")))
    want = {(r.d, r.arm): (r.held, r.viewers) for r in plain.collect()}
    assert got == want


def most_rows(df) -> int:
    """The most rows that any step of the executed plan put out."""
    df.collect()
    found, steps = 0, [df._jdf.queryExecution().executedPlan()]
    while steps:
        step = steps.pop()
        name = step.nodeName()
        if name == "AdaptiveSparkPlan":
            steps.append(step.executedPlan())
        elif name.endswith("QueryStage"):
            steps.append(step.plan())
        children, rows = step.children(), step.metrics().get("numOutputRows")
        steps += [children.apply(i) for i in range(children.size())]
        if rows.isDefined():
            found = max(found, rows.get().value())
    return found


def test_one_inbox_with_many_inputs_and_sends(spark):
    """A shared inbox costs the sum of its inputs, views and sends, not their product."""
    n = 300  # made-up rows that all carry one address
    inputs = frame(spark, "seller_inputs", [
        {"input_id": f"i{i}", "email": "shared", "products": ["SELL_DIRECT"], "created_at": ts("2024-01-01 00:00")}
        for i in range(n)])
    leads = frame(spark, "leads", [{"lead_id": i, "input_id": f"i{i}", "flip_id": i} for i in range(n)])
    assessments = frame(spark, "assessments", [
        {"assessment_id": i, "flip_id": i, "self_completed_at": ts("2024-01-02 00:00")} for i in range(n)])
    # Two views of each lead: at noon of the sending day, and the day after.
    offers = frame(spark, "seller_offers", [
        {"offer_id": 2 * i + k, "lead_id": i, "viewed_at": ts(f"2024-01-{8 + k:02d} 12:00")} for i in range(n) for k in (0, 1)])
    times = ["2024-01-08 12:00", "2024-01-08 13:00", "2024-01-10 00:00"]
    events = frame(spark, "email_events", [
        {"event_id": f"s{m}", "message_id": f"m{m}", "email": "shared", "campaign_id": 1, "event_name": "emailSend",
         "created_at": ts(times[m % 3]), "received_at": ts(times[m % 3])} for m in range(n)])
    flags = ee.qualified_input_flags(inputs, leads, assessments, "SELL_DIRECT")
    sends = ee.experiment_sends(events, CONTROL, TEST, "2024-01-08", "control", "test")
    daily = ee.email_experiment_daily(ee.flagged_sends(flags, sends, events, leads, offers))
    assert most_rows(daily) <= 10 * n
    # 100 sends meet two later views a lead, 100 one, and 100 none, which still makes a row.
    assert {str(r.sent_date): (r.sent, r.held, r.offer_viewers) for r in daily.collect()} == {
        "2024-01-08": (200, 100 * 2 * n + 100 * n, 1), "2024-01-10": (100, 100 * n, 0)}
    nearest = ee.nearest_offer_view_after_send(flags, sends, leads, offers)
    assert most_rows(nearest) <= 10 * n
    assert {(str(r.sent_at), str(r.first_view_at), r.hours_to_view) for r in nearest.collect()} == {
        ("2024-01-08 12:00:00", "2024-01-08 12:00:00", 0.0), ("2024-01-08 13:00:00", "2024-01-09 12:00:00", 23.0),
        ("2024-01-10 00:00:00", "None", None)}


def test_sample_ratio_and_assessment_lag(spark):
    """Recipients belong to the arm of their first send; at a tie, to control."""
    inputs, leads, assessments, _, events = _case(spark)
    tied = frame(spark, "email_events", [
        {"event_id": "e7", "message_id": "m7", "email": "a", "campaign_id": 2, "event_name": "emailSend",
         "created_at": ts("2024-01-08 09:00"), "received_at": ts("2024-01-08 09:00")}])
    sends = ee.experiment_sends(events.unionByName(tied), CONTROL, TEST, "2024-01-08", "control", "test")
    ratio = ee.sample_ratio_check(sends, "control", "test").first()
    assert (ratio.control_recipients, ratio.test_recipients) == (1, 2)
    assert abs(ratio.chi_square - 1 / 3) < 1e-12 and abs(ratio.p_value - 0.5637) < 1e-4
    later = assessments.where("assessment_id = 3").drop("self_completed_at").withColumn(
        "self_completed_at", F.lit("2024-01-09 21:00").cast("timestamp_ntz"))
    flags = ee.qualified_input_flags(inputs, leads, assessments, "SELL_DIRECT")
    lag = ee.email_to_assessment_lag(flags, sends, leads, assessments.where("assessment_id < 3").unionByName(later), "control")
    assert {r.arm: tuple(r)[1:] for r in lag.collect()} == {"control": (1, 0, None), "test": (1, 1, 1.5)}
