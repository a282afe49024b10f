"""Milestones of the seller journey, where exact times and shared inboxes matter."""

from __future__ import annotations

from growthlens.operators.conversion import first_views_from
from growthlens.operators.journey import last_sends_before
from tests.rows import ts


def test_last_send_is_the_latest_not_after_the_input(spark):
    # Made-up times: a send at the input's own time counts, a later one does not, and earlier days do.
    moments = spark.createDataFrame([("a", ts("2024-01-05 10:00")), ("a", ts("2024-01-09 08:00")), ("b", ts("2024-01-05 10:00"))],
                                    "email string, created_at timestamp_ntz")
    sends = spark.createDataFrame([("a", ts("2024-01-05 10:00")), ("a", ts("2024-01-05 09:00")), ("a", ts("2024-01-07 23:00")),
                                   ("a", ts("2024-01-09 08:01")), ("b", ts("2024-01-05 10:01"))],
                                  "email string, created_at timestamp_ntz")
    got = sorted(tuple(r) for r in last_sends_before(moments, sends).collect())
    assert got == [("a", ts("2024-01-05 10:00"), ts("2024-01-05 10:00")), ("a", ts("2024-01-09 08:00"), ts("2024-01-07 23:00")),
                   ("b", ts("2024-01-05 10:00"), None)]


def test_first_view_is_after_the_start_of_the_day(spark):
    views = spark.createDataFrame([("c", ts("2024-01-05 00:00")), ("c", ts("2024-01-08 12:00")), ("c", ts("2024-01-08 09:00"))],
                                  "customer_id string, viewed_at timestamp_ntz")
    days = [ts(f"2024-01-0{d} 00:00").date() for d in (4, 5, 8, 9)]
    starts = spark.createDataFrame([("c", d) for d in days], "customer string, start_date date")
    got = {r.start_date: r.first_view_at for r in first_views_from(views, starts).collect()}
    assert got == dict(zip(days, [ts("2024-01-05 00:00"), ts("2024-01-08 09:00"), ts("2024-01-08 09:00"), None]))
