"""Model quality on held-out rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from growthlens.operators.models import area_under_roc, click_propensity, conversion_uplift
from growthlens.plans import email, models
from tests.conftest import data_root
from tests.rows import frame, ts


def test_held_propensity_auc_on_recent_inputs(spark):
    base = os.path.join(data_root(), "sf0.1")
    scores = models.held_propensity_model(spark, base)
    labels = email.qualified_input_flags(spark, base).select("input_id", F.col("held").alias("label"))
    scored = scores.join(labels, "input_id")
    assert scores.count() == scored.count() > 0
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert area_under_roc(scored) >= 0.60


def test_click_propensity_ranks_later_sends(spark):
    """Made-up sends: those who were sellers before the send click; later sellers don't."""
    sends = spark.createDataFrame(
        [(f"m{i}", f"user{i % 40}", 1 + i % 2, "test" if i % 2 else "control", ts(f"2024-0{1 + i // 200}-{1 + i % 28:02d} 09:00"))
         for i in range(400)], "message_id string, email string, campaign_id bigint, arm string, created_at timestamp_ntz")
    events = frame(spark, "email_events", [
        {"event_id": f"c{i}", "message_id": f"m{i}", "event_name": "emailClick"} for i in range(400) if i % 40 < 10])
    inputs = frame(spark, "seller_inputs", [
        {"input_id": f"i{u}", "email": f"user{u}", "created_at": ts("2023-12-01 00:00" if u < 10 else "2024-03-01 00:00")}
        for u in range(20)])
    scores = click_propensity(sends, events, inputs, "2024-02-01")
    assert scores.count() == 200
    assert area_under_roc(scores, "clicked") > 0.95


def test_uplift_finds_whom_the_treatment_helps(spark):
    """Made-up customers: the treatment works only on those with an input before the experiment."""
    people = [(i, "treatment" if i % 2 else "control", i % 4 < 2) for i in range(800)]
    flags = spark.createDataFrame([(i, arm, int(known and arm == "treatment" or i % 10 == 0)) for i, arm, known in people],
                                  "customer_id bigint, arm string, converted int")
    inputs = frame(spark, "seller_inputs", [
        {"input_id": f"i{i}", "customer_id": i, "created_at": ts("2024-01-01 00:00" if known else "2024-03-02 00:00")}
        for i, _, known in people])
    uplift = {r.customer_id: r.uplift for r in
              conversion_uplift(flags, frame(spark, "app_users", []), inputs, "2024-03-01").collect()}
    assert len(uplift) == 800
    assert min(uplift[i] for i, _, known in people if known) > 0.5 > 0.2 > max(uplift[i] for i, _, known in people if not known)
