"""Entry-page credit, next times, journeys, audiences and payload drift on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.functions.columns import week_start
from growthlens.operators import adjustment, attribution, audience, payload_drift, timelines
from tests.rows import frame, ts

PAGES = ["a", "b", "c"]


def test_page_credit_equals_a_hand_calculated_chain(spark):
    """Made-up paths: v1 a-input, v2 a-b-input, v3 b-none, v4 a-none.  c is never seen.

    From the start 3/4 go to a and 1/4 to b.  From a, 1/3 each go to an input, to
    b and to none; from b, 1/2 go to an input.  So c = 3/4 * (1/3 + 1/6) + 1/8 = 1/2.
    Without a 1/8 are left, without b 3/4 * 1/3 = 1/4.
    """
    typed = {"v1": "a", "v2": "ab", "v3": "b", "v4": "a"}
    rows = [{"event_id": f"{v}{i}", "anonymous_id": v, "value": page, "typed_at": ts(f"2024-08-01 0{i}:59:59")}
            for v, path in typed.items() for i, page in enumerate(path)]
    rows += [{"event_id": "v20", "anonymous_id": "v2", "value": "c", "typed_at": ts("2024-09-01 00:00")},  # a later copy
             {"event_id": "x", "anonymous_id": "v1", "value": "c", "typed_at": ts("2024-06-30 23:59")},
             {"event_id": "y", "anonymous_id": "v1", "value": "other", "typed_at": ts("2024-08-01 00:00")}]
    inputs = frame(spark, "seller_inputs", [{"input_id": v, "visitor_id": v, "market_code": m, "created_at": ts("2024-08-02 00:00")}
                                            for v, m in (("v1", "aaa"), ("v2", "aaa"), ("v3", "bbb"))])
    markets = frame(spark, "markets", [{"market_code": "aaa", "programme_active": False}, {"market_code": "bbb"}])
    got = attribution.page_credit(frame(spark, "address_typing", rows), inputs, markets, PAGES, "2024-07-01").collect()
    assert {g.page: tuple(g[1:]) for g in got} == {
        "a": (3, pytest.approx(3 / 4), pytest.approx(3 / 5), pytest.approx(6 / 5)),
        "b": (2, pytest.approx(1 / 2), pytest.approx(2 / 5), pytest.approx(4 / 5))}
    nobody = attribution.page_credit(frame(spark, "address_typing", rows), inputs.where("false"), markets, PAGES, "2024-07-01")
    assert {tuple(g) for g in nobody.collect()} == {("a", 3, None, None, None), ("b", 2, None, None, None)}


def test_steps_equal_sorted_paths(spark):
    """One visitor has most of the events, many of them at the same time."""
    r, start = random.Random(2), dt.datetime(2024, 8, 1)
    rows = [(r.choice(["busy"] * 5 + ["x", "y"]), r.choice(PAGES), start + dt.timedelta(minutes=r.randrange(600)), f"{i:04}") for i in range(900)]
    want: dict = {}
    for visitor in ("busy", "x", "y"):
        path = ["start", *[row[1] for row in sorted((row for row in rows if row[0] == visitor), key=lambda row: row[2:])],
                "input" if visitor == "x" else "none"]
        for step in zip(path, path[1:]):
            want[step] = want.get(step, 0) + 1
    events = spark.createDataFrame(rows, "visitor_id string, page string, at timestamp_ntz, event_id string").repartition(5)
    steps = attribution.path_steps(events, spark.createDataFrame([("x",), ("x",)], "visitor_id string"))
    assert {(s.source, s.target): s.n for s in steps.collect()} == want


def test_next_times_equal_brute_force(spark):
    """Made-up times close together and days apart, with ties and repeats."""
    r, start = random.Random(5), dt.datetime(2025, 1, 1)
    def at():
        return start + dt.timedelta(days=r.choice([0, 0, 1, 40]), minutes=r.randrange(5), seconds=r.randrange(4))
    moments = [(i, r.choice(["hot", "hot", "k", None, "alone"]), r.choice([at(), at(), at(), None])) for i in range(300)]
    events = [(r.choice(["hot", "hot", "k", None]), r.choice([at(), at(), None])) for _ in range(200)] * 2
    got = timelines.next_times(spark.createDataFrame(moments, "id int, who string, at timestamp_ntz").repartition(4), "who", "at",
                               spark.createDataFrame(events, "who string, seen timestamp_ntz"), "seen", "next")
    want = {i: min((t for who, t in events if who == key and key and at and t and t >= at), default=None) for i, key, at in moments}
    assert {g.id: g.next for g in got.collect()} == want and got.count() == len(moments)


def test_a_new_day_adds_its_own_summaries_only(spark, tmp_path):
    path, rows = str(tmp_path / "days"), []
    for feed, day, people in (("ios", "2025-01-30", range(6000)), ("web", "2025-01-31", range(3000, 9000)), ("ios", "2025-02-01", range(4000, 14000))):
        rows += [(str(p), ts(day), feed) for p in people for _ in range(1 + p % 2)]
    views = spark.createDataFrame([*rows, (None, ts("2025-01-30"), "ios")], "customer_id string, viewed_at timestamp_ntz, feed string")
    audience.store_days(views.where("viewed_at < '2025-02-01'"), path)
    old = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "days").rglob("*.parquet")}
    days = audience.store_days(views.where("viewed_at >= '2025-02-01'"), path)
    files = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "days").rglob("*.parquet")}
    assert old.items() < files.items() and days.count() == 3
    got = {(str(g.month_start), g.feed): tuple(g[2:]) for g in audience.monthly_changes(days).collect()}
    want = {("2025-01-01", "ios"): (6000, 0, 6000, 0), ("2025-01-01", "web"): (6000, 0, 6000, 0), ("2025-01-01", "all"): (9000, 0, 9000, 0),
            ("2025-02-01", "ios"): (10000, 2000, 8000, 4000), ("2025-02-01", "all"): (10000, 5000, 5000, 4000)}
    assert got == {key: tuple(pytest.approx(x, abs=0.05 * 14000) for x in exact) for key, exact in want.items()}
    size = F.theta_sketch_estimate("viewers")
    assert audience.audience(days, "2025-01-31", "2025-02-01").select(size).first()[0] == pytest.approx(11000, rel=0.05)
    assert audience.audience(days, "2025-01-01", "2025-03-01", ["web"]).select(size).first()[0] == pytest.approx(6000, rel=0.05)


def test_drift_names_new_lost_and_respelled_keys(spark):
    """Made-up payloads, some of them broken."""
    payloads = {"2025-01-08": ['[{"_id": "1", "n": 2}, 5, [1]]', '[{"_id": "1", "n": 2}, 5, [1]]', "[{", None], "2025-01-14": ["{}", "[]"],
                "2025-01-22": ['[{"_ID": null, "n": "2"}, {"n": 1.5}]'], "2025-01-27": ["[{}]"], "2025-02-03": ['[{"n": true}]']}
    rows = [{"offer_id": "o", "snapshot_at": ts(day), "history_json": text} for day, texts in payloads.items() for text in texts]
    fields = payload_drift.weekly_fields(frame(spark, "buyer_offers", rows))
    got = {(str(g.week_start), *g[1:]) for g in payload_drift.schema_drift(fields).collect()}
    assert got == {
        ("2025-01-06", "_id", "string", 1, "new", False), ("2025-01-06", "n", "number", 1, "new", False),
        ("2025-01-20", "_id", "string", 0, "lost", True), ("2025-01-20", "_ID", "null", 1, "new", False),
        ("2025-01-20", "n", "string", 1, "new", False), ("2025-01-20", "n", "number", 1, "kept", False),
        ("2025-01-27", "_ID", "null", 0, "lost", False), ("2025-01-27", "n", "string", 0, "lost", False),
        ("2025-01-27", "n", "number", 0, "lost", False), ("2025-02-03", "n", "boolean", 1, "new", False)}
    assert spark.range(1).select(week_start(F.lit("2025-01-08").cast("date"))).first()[0] == dt.date(2025, 1, 6)


@pytest.mark.parametrize("case", ["usual", "constant", "follows", "one arm", "tied", "few"])
def test_adjusted_lift_equals_least_squares(spark, case):
    r = np.random.default_rng(6)
    n = 3 if case == "few" else 400
    t = np.array([0, 1, 1]) if case == "few" else r.integers(0, 2, n)
    x1, x2 = r.poisson(3, n), r.poisson(1, n)
    y = (r.random(n) < 0.1 + 0.1 * t + 0.1 * x1).astype(int)
    if case == "constant":
        x2[:] = 7
    elif case == "follows":
        x2 = 2 * x1 + 1
    elif case == "one arm":
        t[:] = 1
    elif case == "tied":
        x2 = 3 * t + x1
    rows = [("treatment" if a else "control", int(b), int(c), int(d)) for a, b, c, d in zip(t, y, x1, x2)] + [("error", 1, 99, 5)]
    data = spark.createDataFrame(rows, "arm string, converted int, p int, q int")
    got = adjustment.adjusted_lift(data, ["p", "q"]).first()
    assert got.rows == n and got.raw_lift == (None if case == "one arm" else pytest.approx(y[t == 1].mean() - y[t == 0].mean()))
    if case in ("one arm", "tied"):
        assert got[2:] == (None,) * 4
        return
    design = np.column_stack([np.ones(n), x1, *([x2] if case in ("usual", "few") else []), t]).astype(float)
    if case == "few":
        assert got.std_error is None
        return
    fit = np.linalg.lstsq(design, y, rcond=None)[0]
    error = np.sqrt(((y - design @ fit) ** 2).sum() / (n - design.shape[1]) * np.linalg.inv(design.T @ design)[-1, -1])
    assert got[2:] == tuple(pytest.approx(v) for v in (fit[-1], error, fit[-1] - 1.959964 * error, fit[-1] + 1.959964 * error))
    assert adjustment.adjusted_lift(data.where("p < 0"), ["p"]).first() == (0, None, None, None, None, None)
