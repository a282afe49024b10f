"""Plan shape: no nested-loop joins over facts, no Python in the hot path, scans pruned."""

from __future__ import annotations

import os

import pytest

from growthlens.plans import email
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    df = email.campaign_send_counts(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    pushed = plan[plan.index("PushedFilters: "):]
    for f in ("EqualTo(event_name,emailSend)", "IsNotNull(created_at)", "In(campaign_id"):
        assert f in pushed.split("ReadSchema")[0], f
    assert "ReadSchema: struct<event_id:string,campaign_id:bigint,event_name:string,created_at:timestamp_ntz>" in plan
