"""Sessionisation by time buckets equals the sorted-gap definition."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.operators.listing_views import listing_view_sessions


def _brute(views):
    out = {}
    for cust in {c for c, _ in views}:
        times = sorted(t for c, t in views if c == cust)
        sessions = 1 + sum(1 for a, b in zip(times, times[1:]) if (b - a) > dt.timedelta(minutes=30))
        out[cust] = (len(times), sessions, times[0], times[-1])
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.integers(0, 600)), min_size=1, max_size=80))
def test_bucket_sessions_equal_sorted_gaps(spark, raw):
    base = dt.datetime(2024, 1, 1)
    # Minutes chosen so that gaps of exactly 30 minutes and equal times occur.
    views = [(c, base + dt.timedelta(minutes=m)) for c, m in raw]
    df = spark.createDataFrame(views, "customer_id string, viewed_at timestamp_ntz")
    got = {r.customer_id: (r.views, r.sessions, r.first_view_at, r.last_view_at)
           for r in listing_view_sessions(df).collect()}
    assert got == _brute(views)
