"""Rollups: the two 7-day averages (hand-worked) and trailing distinct counts against brute force."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.operators import rollups as ru
from tests.rows import frame, ts


def _inputs(spark, per_day: dict[str, int]):
    rows = []
    for day, n in per_day.items():
        for k in range(n):
            rows.append({"input_id": f"{day}-{k}", "created_at": ts(f"{day} 10:00")})
    return frame(spark, "seller_inputs", rows)


def test_pivot_divides_by_seven_and_reports_empty_days(spark):
    inputs = _inputs(spark, {"2024-02-28": 14, "2024-03-01": 7})
    rows = ru.period_pivot(inputs, "2024-01-01", "2024-04-01").collect()
    got = [(str(r.report_date), str(r.month_day), r.inputs_t7, r.inputs_d1) for r in rows]
    assert got == [
        ("2024-03-07", "2000-03-07", 1, 0), ("2024-03-06", "2000-03-06", 1, 0),
        ("2024-03-05", "2000-03-05", 3, 0), ("2024-03-04", "2000-03-04", 3, 0),
        ("2024-03-03", "2000-03-03", 3, 0), ("2024-03-02", "2000-03-02", 3, 0),
        ("2024-03-01", "2000-03-01", 3, 7), ("2024-02-29", "2000-02-29", 2, 0),
        ("2024-02-28", "2000-02-28", 2, 14),
    ]
    cut = ru.period_pivot(inputs, "2024-01-01", "2024-03-07").collect()
    assert str(cut[0].report_date) == "2024-02-29"


def test_trailing_average_counts_only_days_with_rows(spark):
    daily = spark.createDataFrame([(dt.date(2024, 2, 28), 14), (dt.date(2024, 3, 1), 7)], "d date, n bigint")
    rows = ru.trailing_daily_average(daily, "d", {"avg": "n"}, "2024-04-01").collect()
    got = [(str(r.report_date), r.avg) for r in rows]
    assert got == [("2024-03-07", 7), ("2024-03-06", 7), ("2024-03-05", 11), ("2024-03-04", 11),
                   ("2024-03-03", 11), ("2024-03-02", 11), ("2024-03-01", 11), ("2024-02-29", 14),
                   ("2024-02-28", 14)]
    assert str(ru.trailing_daily_average(daily, "d", {"avg": "n"}, "2024-03-07").collect()[0].report_date) == "2024-03-06"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 40)), min_size=1, max_size=60),
       st.sampled_from([1, 3, 7, 28]))
def test_trailing_distinct_equals_brute_force(spark, pairs, n):
    base = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(f"id{i}", base + dt.timedelta(days=d)) for i, d in pairs], "id string, day date")
    got = {(r.report_date, r.distinct_ids) for r in ru.trailing_distinct_counts(df, "id", "day", {"W": n}).collect()}
    want = {}
    for i, d in set(pairs):
        for k in range(n):
            want.setdefault(base + dt.timedelta(days=d + k), set()).add(i)
    assert got == {(day, len(ids)) for day, ids in want.items()}


def test_year_over_year_aligns_same_calendar_day(spark):
    rnd = random.Random(3)
    rows = [{"input_id": f"x{k}", "created_at": ts(f"2024-0{rnd.randrange(1, 4)}-{rnd.randrange(1, 28):02d} 08:00")}
            for k in range(200)]
    rows += [{"input_id": f"y{k}", "created_at": ts(f"2025-0{rnd.randrange(1, 4)}-{rnd.randrange(1, 28):02d} 08:00")}
             for k in range(200)]
    inputs = frame(spark, "seller_inputs", rows)
    out = {r.report_date: r for r in ru.inputs_year_over_year(spark, inputs, "2025-01-01", "2025-03-31").collect()}
    assert len(out) == 90
    ref = {r.report_date: r.inputs_t7 for r in ru.inputs_year_over_year(spark, inputs, "2024-01-01", "2024-12-31").collect()}
    for d, r in out.items():
        prior = d.replace(year=2024)
        assert abs(r.prior_t7 - ref[prior]) < 1e-12
