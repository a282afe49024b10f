"""Facts over any period table, against nested loops."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from growthlens.operators import periods as pd


@pytest.fixture(scope="module")
def made_up(spark):
    r, start = random.Random(4), dt.datetime(2024, 2, 28)
    facts = [(i, r.choice(["a", "b", "c", "d", "e", None, "busy", "busy"]),
              start + dt.timedelta(minutes=r.choice([r.randrange(9000), 60 * r.randrange(200)]))) for i in range(400)]
    facts += [(1000, "late", None), (1001, "b", dt.datetime(2031, 1, 1)), (1002, "a", dt.datetime(1950, 1, 1, 5))]
    periods = [("century", dt.datetime(1940, 1, 1), dt.datetime(2040, 1, 1)), ("empty", start, start), ("none", None, start),
               ("turned", start + dt.timedelta(3), start), ("before", dt.datetime(1900, 1, 1), dt.datetime(1901, 1, 1))]
    for i in range(120):
        begin = start + dt.timedelta(minutes=r.choice([r.randrange(9000), 1440 * r.randrange(7)]))
        periods.append((f"p{i}", begin, begin + dt.timedelta(minutes=r.choice([0, 1, 20, 60, 1440, 5000, r.randrange(9000)]))))
    return (facts, periods, spark.createDataFrame(facts, "id long, visitor string, at timestamp_ntz").repartition(4),
            spark.createDataFrame(periods, "key string, begin_period timestamp_ntz, end_period timestamp_ntz"))


def holds(at, begin, end) -> bool:
    return None not in (at, begin, end) and begin <= at < end


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joined_periods_equal_nested_loops(made_up, how):
    facts, periods, frame, table = made_up
    got = pd.join_periods(frame, "at", table, how=how)
    want = [(i, key) for i, _, at in facts for key, b, e in periods if holds(at, b, e)]
    if how == "left":
        want += [(i, None) for i, _, at in facts if not any(holds(at, b, e) for _, b, e in periods)]
    assert sorted(((r.id, r.key) for r in got.collect()), key=str) == sorted(want, key=str)
    assert got.columns == ["id", "visitor", "at", "key", "begin_period", "end_period"]
    plan = got._jdf.queryExecution().toString()
    assert not re.search("NestedLoop|Cartesian", plan)


def test_distinct_counts_equal_nested_loops(made_up):
    facts, periods, frame, table = made_up
    got = pd.distinct_by_period(frame, "at", {"visitors": F.col("visitor"), "facts": F.col("id")}, table, "key")
    want = {}
    for key, b, e in periods:
        inside = [(i, v) for i, v, at in facts if holds(at, b, e)]
        if inside:
            want[key] = len({v for _, v in inside if v}), len(inside)
    assert {r.key: (r.visitors, r.facts) for r in got.collect()} == want
    assert not re.search("NestedLoop|Cartesian", got._jdf.queryExecution().toString())


def test_averages_count_days_that_begin_in_the_period(spark, made_up):
    _, periods, _, table = made_up
    daily = [(dt.date(2024, 2, 27) + dt.timedelta(i), i * i + 1) for i in (0, 1, 2, 4, 5, 9)]
    got = pd.average_by_period(spark.createDataFrame(daily, "day date, n long"), "day", "n", table, "key")
    want = {}
    for key, b, e in periods:
        inside = [n for day, n in daily if holds(dt.datetime.combine(day, dt.time()), b, e)]
        if inside:
            want[key] = (2 * sum(inside) + len(inside)) // (2 * len(inside))
    assert {r.key: r.n for r in got.collect()} == want


def test_no_periods_or_no_facts(made_up):
    _, _, frame, table = made_up
    for facts, periods in ((frame.where("id < 0"), table), (frame, table.where("key = ''"))):
        assert pd.join_periods(facts, "at", periods).count() == 0
        assert pd.distinct_by_period(facts, "at", {"n": F.col("id")}, periods, "key").count() == 0
    assert pd.join_periods(frame, "at", table.where("key = ''"), how="left").count() == frame.count()
