"""Loads: quarantine, idempotent reruns, resume after a stop, order-free upserts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from growthlens import loads
from growthlens.plans import email
from tests.conftest import data_root
from tests.rows import frame, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_email_load_quarantines_and_reruns_identically(spark):
    # Made-up events: one valid send delivered twice, one unknown event name,
    # one without a message id.
    events = frame(spark, "email_events", [
        {"event_id": "e1", "message_id": "m1", "email": "a", "event_name": "emailSend",
         "created_at": ts("2024-01-01 10:00"), "received_at": ts("2024-01-01 10:05")},
        {"event_id": "e1", "message_id": "m1", "email": "a", "event_name": "emailSend",
         "created_at": ts("2024-01-01 10:00"), "received_at": ts("2024-01-03 10:05")},
        {"event_id": "e2", "message_id": "m1", "email": "a", "event_name": "emailclick",
         "created_at": ts("2024-01-01 11:00"), "received_at": ts("2024-01-01 11:05")},
        {"event_id": "e3", "message_id": None, "email": "a", "event_name": "emailOpen",
         "created_at": ts("2024-01-01 11:00"), "received_at": ts("2024-01-01 11:05")},
    ])
    root = tempfile.mkdtemp(prefix="load-")
    first = _rows(loads.email_events_load(events, f"{root}/t", f"{root}/q"))
    second = _rows(loads.email_events_load(events, f"{root}/t", f"{root}/q"))
    assert first == second and len(first) == 1 and first[0][6] == ts("2024-01-01 10:05")
    assert [d for d in os.listdir(f"{root}/t") if not d.startswith(("_", "."))] == ["event_date=2024-01-01"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/q").collect())
    assert reasons == ["missing message_id", "unknown event_name"]


def test_page_view_load_resumes_without_loss_or_duplicates(spark):
    views = spark.read.parquet(os.path.join(data_root(), "sf0.01", "page_views.parquet"))
    a = tempfile.mkdtemp(prefix="pv-a-")
    full = loads.page_views_incremental_load(views, f"{a}/t", f"{a}/q", f"{a}/s", batch_days=60)
    b = tempfile.mkdtemp(prefix="pv-b-")
    loads.page_views_incremental_load(views, f"{b}/t", f"{b}/q", f"{b}/s", batch_days=60, stop_after=2)
    resumed = loads.page_views_incremental_load(views, f"{b}/t", f"{b}/q", f"{b}/s", batch_days=60)
    assert _rows(full) == _rows(resumed)
    assert resumed.count() == resumed.select("event_id").distinct().count() == views.select("event_id").distinct().count()


def test_upsert_is_order_and_replay_free(spark):
    offers = spark.read.parquet(os.path.join(data_root(), "sf0.01", "buyer_offers.parquet"))
    once = loads.upsert_latest_snapshots(None, offers)
    newest_first = loads.upsert_latest_snapshots(offers.where(F.col("snapshot_at") >= "2025-01-01"),
                                                 offers.where(F.col("snapshot_at") < "2025-01-01"))
    replayed = loads.upsert_latest_snapshots(once, offers)
    assert _rows(once) == _rows(newest_first) == _rows(replayed)
    assert once.count() == offers.select("offer_id").distinct().count()


def test_input_load_writes_day_folders_checks_markets_and_quarantines_repeats(spark):
    # Made-up inputs: two days, a repeated input id, a NULL created_at, market codes in two cases.
    inputs = frame(spark, "seller_inputs", [
        {"input_id": "i1", "market_code": "PHX", "created_at": ts("2024-01-01 09:00")},
        {"input_id": "i2", "market_code": "phx", "created_at": ts("2024-01-01 23:59")},
        {"input_id": "i3", "market_code": None, "created_at": ts("2024-01-02 00:00")},
        {"input_id": "i4", "market_code": "PHX", "created_at": ts("2024-01-02 08:00")},
        {"input_id": "i4", "market_code": "PHX", "created_at": ts("2024-01-02 08:00")},
        {"input_id": "i5", "market_code": "PHX", "created_at": None},
    ])
    markets = spark.createDataFrame([("PHX", "Phoenix", True, "AZ", None)],
                                    "market_code string, market_name string, programme_active boolean, "
                                    "state_code string, launched_on date")
    root = tempfile.mkdtemp(prefix="load-")
    table = loads.seller_inputs_load(inputs, markets, f"{root}/t", f"{root}/q")
    got = sorted((r.input_id, r.market_known, str(r.created_date)) for r in table.collect())
    assert got == [("i1", True, "2024-01-01"), ("i2", False, "2024-01-01"), ("i3", False, "2024-01-02")]
    folders = sorted(d for d in os.listdir(f"{root}/t") if not d.startswith(("_", ".")))
    assert folders == ["created_date=2024-01-01", "created_date=2024-01-02"]
    reasons = sorted((r.input_id, r.reason) for r in spark.read.parquet(f"{root}/q").collect())
    assert reasons == [("i4", "repeated input_id"), ("i4", "repeated input_id"), ("i5", "missing created_at")]


def test_page_views_that_arrive_in_an_unfinished_period_are_loaded(spark):
    """Stop in the middle of a period, at a time that more rows share, then load the rest."""
    views = spark.read.parquet(os.path.join(data_root(), "sf0.001", "page_views.parquet"))
    middle = views.orderBy("received_at").select("received_at").offset(views.count() // 2).first()[0]
    tied = views.where(F.col("received_at") == middle).limit(1).withColumn("event_id", F.lit("made-up-later-row"))
    root = tempfile.mkdtemp(prefix="pv-c-")
    dirs = [f"{root}/{d}" for d in "tqs"]
    loads.page_views_incremental_load(views.where(F.col("received_at") <= middle), *dirs)
    everything = views.unionByName(tied)
    got = loads.page_views_incremental_load(everything, *dirs)
    other = tempfile.mkdtemp(prefix="pv-d-")
    assert _rows(got) == _rows(loads.page_views_incremental_load(everything, *[f"{other}/{d}" for d in "tqs"], batch_days=9999))
    again = loads.page_views_incremental_load(everything, *dirs)
    assert again.count() == got.count() == everything.select("event_id").distinct().count()


def test_offer_table_merges_new_snapshots_into_the_stored_version(spark):
    """Newer snapshots first, older ones in a second run: the newest of each offer stays."""
    offers = spark.read.parquet(os.path.join(data_root(), "sf0.001", "buyer_offers.parquet"))
    table = tempfile.mkdtemp(prefix="offers-") + "/t"
    loads.buyer_offers_latest_upsert(offers.where(F.col("snapshot_at") >= "2025-01-01"), table)
    merged = loads.buyer_offers_latest_upsert(offers.where(F.col("snapshot_at") < "2025-01-01"), table)
    assert _rows(merged) == _rows(loads.upsert_latest_snapshots(None, offers))


def test_reports_called_twice_do_not_disturb_each_other(spark):
    base = os.path.join(data_root(), "sf0.001")
    first = email.email_experiment_readout(spark, base)
    second = email.email_experiment_readout(spark, base)
    email.experiment_daily_intervals(spark, base)
    assert first.collect() == second.collect()
