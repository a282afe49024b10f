"""The forecast beats repeating last week, and knows nothing of the days it forecasts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from growthlens.operators.forecast import market_inputs_forecast
from growthlens.sources import Warehouse
from tests.conftest import data_root

CUTOFF = "2025-06-03 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01"])
def test_forecast_is_closer_than_last_week(spark, folder):
    wh = Warehouse(spark, os.path.join(data_root(), folder))
    forecast = market_inputs_forecast(wh.seller_inputs, wh.markets, CUTOFF).collect()
    days = wh.seller_inputs.groupBy("market_code", F.to_date("created_at").alias("day")).count()
    counts = {(c.market_code, c.day): c["count"] for c in days.collect()}
    assert len(forecast) == wh.markets.count() * 28 and all(f.forecast >= 0 for f in forecast)
    own = naive = 0.0
    for f in forecast:
        true = counts.get((f.market_code, f.forecast_date), 0)
        last_week = f.forecast_date - dt.timedelta(7 * (1 + (f.forecast_date - dt.date(2025, 6, 3)).days // 7))
        own += (f.forecast - true) ** 2
        naive += (counts.get((f.market_code, last_week), 0) - true) ** 2
    assert own ** 0.5 < 0.9 * naive ** 0.5


def test_later_inputs_change_nothing(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    all_rows = market_inputs_forecast(wh.seller_inputs, wh.markets, CUTOFF).collect()
    before = market_inputs_forecast(wh.seller_inputs.where(F.col("created_at") < CUTOFF), wh.markets, CUTOFF).collect()
    assert sorted(all_rows) == sorted(before)
    nothing = market_inputs_forecast(wh.seller_inputs.where("false"), wh.markets, CUTOFF).collect()
    assert len(nothing) == len(all_rows) and {n.forecast for n in nothing} == {0.0}
