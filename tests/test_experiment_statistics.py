"""Survival curves, bootstrap intervals and daily watching, against plain calculations and known rates."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.operators import bootstrap, sequential, survival

END = dt.date(2025, 6, 30)


def plain_survival(rows, days: int = 14):
    """Walk through the days of each arm; a row leaves after its last day."""
    table = {}
    for arm in {r[0] for r in rows}:
        left = 1.0
        for k in range(days + 1):
            followed = [(g, min(days, (END - day).days)) for a, day, g in rows if a == arm and day <= END]
            gone = [(g if g is not None and 0 <= g <= f else None, f) for g, f in followed]
            at_risk = sum(f >= k and (g is None or g >= k) for g, f in gone)
            converted = sum(g == k for g, _ in gone)
            left *= 1 - converted / at_risk if at_risk else 1
            table[arm, k] = at_risk, converted, 1 - left
    gap = variance = 0.0
    for k in range(days + 1):
        (n1, d1, _), (n2, d2, _) = (table.get((arm, k), (0, 0, 0)) for arm in ("control", "treatment"))
        n, d = n1 + n2, d1 + d2
        if n:
            gap += d1 - d * n1 / n
        if n > 1:
            variance += d * n1 * n2 * (n - d) / (n * n * (n - 1))
    return table, math.erfc(math.sqrt(gap * gap / variance / 2)) if variance else None


@pytest.mark.parametrize("arms", [["control", "treatment", "error"], ["control"], ["treatment", "error"]])
def test_survival_equals_a_plain_calculation(spark, arms):
    r = random.Random(len(arms))
    rows = [(r.choice(arms), END - dt.timedelta(r.randrange(-2, 30)), r.choice([None, None, -3, 0, 0, *range(20)])) for _ in range(300)]
    got = survival.conversion_survival(spark.createDataFrame(rows, "arm string, registered_date date, gap_days int"), END).collect()
    table, p = plain_survival(rows)
    assert {(g.arm, g.day_k): (g.at_risk, g.converted, pytest.approx(g.conversion_rate)) for g in got} == table
    assert {g.logrank_p for g in got} == {None} if p is None else all(g.logrank_p == pytest.approx(p) for g in got)


def test_everyone_converts_on_the_first_day(spark):
    rows = spark.createDataFrame([("control", END - dt.timedelta(20), 0)] * 3, "arm string, registered_date date, gap_days int")
    got = survival.conversion_survival(rows, END).orderBy("day_k").collect()
    assert [g.at_risk for g in got] == [3] + [0] * 14 and all(g.conversion_rate == 1 for g in got)
    assert survival.conversion_survival(rows.where("gap_days > 0"), END).count() == 0


@pytest.fixture(scope="module")
def repeated_sends(spark):
    """Made-up recipients who get 1 to 30 emails each and differ in how readily they click: 10% overall, 15% in the test arm."""
    r, rows = random.Random(8), []
    for person in range(3000):
        arm, taste = ("c", 0.2) if person % 2 else ("t", 0.3)
        taste *= r.random()
        for n in range(r.choice([1, 2, 5, 30])):
            rows.append((f"p{person}", f"m{person}-{n}", dt.datetime(2025, 3, 1 + n % 15), arm, int(r.random() < taste), int(r.random() < 0.1)))
    return rows, spark.createDataFrame(rows, "email string, message_id string, sent_at timestamp_ntz, arm string, clicks int, held_rows int")


def test_intervals_follow_recipients_and_not_emails(repeated_sends):
    rows, frame = repeated_sends
    got = {(g.metric, g.arm): g for g in bootstrap.recipient_intervals(frame.repartition(7), "c", "t").collect()}
    assert len(got) == 6
    rates = {}
    for arm, true in (("c", 0.1), ("t", 0.15)):
        own = [row for row in rows if row[3] == arm]
        sent, clicked = Counter(row[0] for row in own), Counter(row[0] for row in own if row[4])
        rate = rates[arm] = sum(clicked.values()) / len(own)
        # The spread of a ratio of sums over independent recipients.
        error = math.sqrt(sum((clicked[p] - rate * n) ** 2 for p, n in sent.items())) / len(own)
        g = got["click_rate", arm]
        # A sound interval still misses the true rate once in 20 times, so its position and width are compared.
        assert g.rate == pytest.approx(rate) and abs(rate - true) < 4 * error
        assert (g.ci_low, g.ci_high) == (pytest.approx(rate - 1.96 * error, abs=error / 5), pytest.approx(rate + 1.96 * error, abs=error / 5))
        assert g.ci_high - g.ci_low > 1.2 * 2 * 1.96 * math.sqrt(rate * (1 - rate) / len(own))
    assert got["click_rate", "lift"].rate == pytest.approx(rates["t"] - rates["c"])
    again = bootstrap.recipient_intervals(frame.orderBy(F.rand(1)).repartition(2), "c", "t")
    assert {(g.metric, g.arm): g for g in again.collect()} == got
    alone = bootstrap.recipient_intervals(frame.where("arm = 'c'"), "c", "t").collect()
    assert sorted((g.metric, g.arm) for g in alone) == [("click_rate", "c"), ("held_rate", "c")]


def test_looking_daily_raises_few_false_alarms(spark):
    """1,000 made-up experiments without a difference and 50 with one, each watched for 40 days."""
    r, rows = np.random.default_rng(3), []
    for experiment in range(1050):
        test_rate = 0.05 if experiment < 1000 else 0.08
        for day in range(40):
            n = r.integers(20, 120, 2)
            rows.append((experiment, dt.date(2025, 1, 1) + dt.timedelta(day), int(n[0]), int(r.binomial(n[0], 0.05)),
                         int(n[1]), int(r.binomial(n[1], test_rate))))
    daily = spark.createDataFrame(rows, "experiment int, watch_date date, control_recipients long, control_clicked long, "
                                        "test_recipients long, test_clicked long")
    watched = sequential.watched_difference(daily, by=["experiment"])
    stopped = {s.experiment for s in watched.where("stop").select("experiment").distinct().collect()}
    assert sum(e < 1000 for e in stopped) <= 50 and sum(e >= 1000 for e in stopped) >= 25
    one = [w.p_value for w in watched.where("experiment = 1001").orderBy("watch_date").collect()]
    assert one == sorted(one, reverse=True) and max(one) <= 1
