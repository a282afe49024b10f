"""Daily address inputs expected in each market over the coming weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import date_lit, safe_ratio, ts_lit


def market_inputs_forecast(inputs: DataFrame, markets: DataFrame, cutoff, days: int = 28, weeks: int = 8) -> DataFrame:
    """Per market and date, for ``days`` dates from ``cutoff`` on: the expected number of inputs.

    A market's level is its daily mean over the last ``weeks`` weeks, which
    evens out the noise of single days.  How weekdays differ is taken from all
    markets together, since one alone has too few inputs to tell.  Only inputs
    before ``cutoff`` are read; markets without any get 0.
    """
    recent = inputs.where((F.col("created_at") < ts_lit(cutoff)) & (F.col("created_at") >= ts_lit(cutoff) - F.make_dt_interval(F.lit(7 * weeks))))
    known = recent.join(F.broadcast(markets.select("market_code")), "market_code", "left_semi")
    counts = known.groupBy("market_code", F.dayofweek("created_at").alias("weekday")).agg(F.count("*").alias("n"))
    # One row per market and weekday from here on.
    levels = counts.groupBy("market_code").agg((F.sum("n") / (7 * weeks)).alias("level"))
    weekdays = counts.groupBy("weekday").agg(F.sum("n").alias("n"))
    mean = weekdays.agg((F.sum("n") / 7).alias("mean"))
    dates = F.explode(F.sequence(date_lit(cutoff), F.date_add(date_lit(cutoff), days - 1))).alias("forecast_date")
    calendar = mean.select("mean", dates).withColumn("weekday", F.dayofweek("forecast_date")).join(weekdays, "weekday", "left")
    factor = F.coalesce(safe_ratio(F.coalesce("n", F.lit(0)), "mean"), F.lit(0.0))
    year = calendar.agg(F.collect_list(F.struct("forecast_date", factor.alias("factor"))).alias("dates")).withColumn("_one", F.lit(1))
    return (markets.select("market_code", F.lit(1).alias("_one")).join(F.broadcast(year), "_one")
            .select("market_code", F.explode("dates").alias("d")).join(levels, "market_code", "left")
            .select("market_code", "d.forecast_date", (F.coalesce("level", F.lit(0.0)) * F.col("d.factor")).alias("forecast")))
