"""An experiment's effect, corrected for what customers did before it began.

Customers who were active before convert more often in either arm.  A least-squares
fit takes that part out of the noise, so smaller effects can be told from it.
Spark adds up products of the columns; the fit needs nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import Z95, ts_lit


def customer_history(flags: DataFrame, views: DataFrame, inputs: DataFrame, until) -> DataFrame:
    """``flags`` with each customer's listing views and address inputs up to and including ``until``."""
    seen = (views.where((F.col("viewed_at") <= ts_lit(until)) & F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("_viewer")).agg(F.count("*").alias("views_before")))
    sent = (inputs.where((F.col("created_at") <= ts_lit(until)) & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count("*").alias("inputs_before")))
    return (flags.join(seen, F.col("customer_id").cast("string") == F.col("_viewer"), "left").drop("_viewer")
            .join(sent, "customer_id", "left").na.fill(0, ["views_before", "inputs_before"]))


def adjusted_lift(rows: DataFrame, history: Sequence[str], treatment: str = "treatment", control: str = "control", z: float = Z95) -> DataFrame:
    """One row: rows, raw_lift, adjusted_lift, std_error, ci_low and ci_high of ``treatment`` against ``control``.

    ``rows`` has arm, converted (0 or 1) and the whole-numbered columns
    ``history``.  A column that is constant, or follows from the others, is left
    out.  What can't be estimated is NULL.
    """
    data = rows.where(F.col("arm").isin(treatment, control)).select(
        F.lit(1).alias("one"), *[F.col(c).alias(f"x{i}") for i, c in enumerate(history)],
        (F.col("arm") == treatment).cast("int").alias("t"), F.col("converted").alias("y"))
    pairs = list(combinations_with_replacement(data.columns, 2))
    sums = data.agg(*[F.sum(F.col(a).cast("decimal(19,0)") * F.col(b)) for a, b in pairs]).first()
    # Exact fractions, so that a column which follows from others is recognised as such.
    product = {}
    for (a, b), total in zip(pairs, sums):
        product[a, b] = product[b, a] = Fraction(int(total or 0))

    number, treated = product["one", "one"], product["t", "t"]
    raw = None
    if 0 < treated < number:
        raw = float(product["t", "y"] / treated - (product["one", "y"] - product["t", "y"]) / (number - treated))
    fitted, lift, error = 0, None, None
    for column in data.columns[:-1]:
        left = product[column, column]
        if not left:
            continue
        fitted += 1
        share = {other: product[column, other] / left for other in data.columns}
        if column == "t":
            lift = share["y"]
            rest = product["y", "y"] - lift * product["t", "y"]
            if number > fitted:
                error = math.sqrt(rest / (number - fitted) / left)
        # Take out of all columns what this one explains.
        product = {(a, b): value - share[a] * product[column, b] for (a, b), value in product.items()}
    bounds = (None, None) if error is None else (float(lift) - z * error, float(lift) + z * error)
    return rows.sparkSession.createDataFrame(
        [(int(number), raw, None if lift is None else float(lift), error, *bounds)],
        "rows bigint, raw_lift double, adjusted_lift double, std_error double, ci_low double, ci_high double")
