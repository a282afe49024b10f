"""Approximate reports stay within their stated error; the sample keeps whole messages."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from growthlens.operators import email_engagement
from growthlens.plans import conversion, email
from tests.conftest import data_root, duck_connection
from tests.rows import frame


def test_approx_daily_viewers_within_five_percent(spark):
    base = os.path.join(data_root(), "sf0.1")
    approx = {r.view_date: r.viewers_estimate for r in conversion.approx_daily_listing_viewers(spark, base).collect()}
    exact = {r[0]: r[1] for r in
             conversion.unified_listing_views(spark, base).where(F.col("customer_id").isNotNull())
             .groupBy(F.to_date("viewed_at")).agg(F.count_distinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert approx[d] >= 1 and abs(approx[d] - n) <= 0.05 * n


def test_approx_campaign_recipients_within_five_percent(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = {r.campaign_id: (r.sends, r.recipients_estimate)
           for r in email.approx_campaign_recipients(spark, base).collect()}
    want = duck_connection(base).execute(
        "SELECT campaign_id, count(DISTINCT event_id), count(DISTINCT email) FROM email_events "
        "WHERE event_name = 'emailSend' GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for cid, sends, recipients in want:
        assert got[cid][0] == sends
        assert abs(got[cid][1] - recipients) <= 0.05 * recipients


def test_campaign_recipients_keep_no_sketch_for_each_event(spark, capsys):
    sends = [{"event_id": f"e{i % 6}", "message_id": f"m{i}", "email": f"r{i % 4}@x", "campaign_id": None if i % 2 else 1,
              "event_name": "emailSend"} for i in range(12)]
    found = email_engagement.approx_campaign_recipients(frame(spark, "email_events", sends))
    assert {r.campaign_id: (r.sends, r.recipients_estimate) for r in found.collect()} == {1: (3, 2.0), None: (3, 2.0)}
    found.explain("formatted")
    by_event = [part for part in capsys.readouterr().out.split("\n\n") if "Keys" in part and "event_id" in part.split("Keys")[1].split("\n")[0]]
    assert by_event and not any("approx_count_distinct" in part for part in by_event)


def test_approx_latency_quantiles_within_rank_error(spark):
    base = os.path.join(data_root(), "sf0.1")
    approx = {r.campaign_id: r for r in email.approx_click_latency_quantiles(spark, base).collect()}
    lat = {}
    from growthlens.operators import email_engagement as eng
    from growthlens.operators.email_experiment import canonical_events
    for r in eng.click_latencies(canonical_events(spark.read.parquet(os.path.join(base, "email_events.parquet")))).collect():
        lat.setdefault(r.campaign_id, []).append(r.latency_minutes)
    assert approx.keys() == lat.keys()
    for cid, values in lat.items():
        n = len(values)
        assert approx[cid].clicked_messages == n
        for q, v in ((0.5, approx[cid].p50_minutes), (0.9, approx[cid].p90_minutes)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert (q - 0.01) * n <= at_or_below <= (q + 0.01) * n + 1


def test_frequent_recipients_thresholds(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = {r.email: r.sends_estimate for r in email.frequent_recipients(spark, base).collect()}
    con = duck_connection(base)
    total = con.execute("SELECT count(DISTINCT event_id) FROM email_events WHERE event_name = 'emailSend'").fetchone()[0]
    counts = dict(con.execute("SELECT email, count(DISTINCT event_id) FROM email_events "
                              "WHERE event_name = 'emailSend' GROUP BY 1").fetchall())
    for e, n in counts.items():
        if n >= 0.005 * total:
            assert e in got
        if n < 0.004 * total:
            assert e not in got
    for e, est in got.items():
        assert abs(est - counts[e]) <= 0.001 * total


def test_message_sample_keeps_whole_messages(spark):
    base = os.path.join(data_root(), "sf0.1")
    sample = email.message_sample(spark, base)
    again = email.message_sample(spark, base)
    assert sorted(r.event_id for r in sample.collect()) == sorted(r.event_id for r in again.collect())
    kept = sample.select("message_id").distinct()
    events = spark.read.parquet(os.path.join(base, "email_events.parquet"))
    whole = events.join(kept, "message_id").select("event_id").distinct().count()
    assert sample.count() == whole == sample.select("event_id").distinct().count()
    share = kept.count() / events.select("message_id").distinct().count()
    assert 0.005 < share < 0.02
