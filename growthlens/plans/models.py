"""Model jobs bound to a warehouse folder: held and click propensity, conversion uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import models
from growthlens.plans import conversion as conv_plans
from growthlens.plans import email as email_plans
from growthlens.plans import params as P
from growthlens.sources import Warehouse


def held_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of inputs from the cut-off on, by chance of a held assessment."""
    wh = Warehouse(spark, base_dir)
    flags = email_plans.qualified_input_flags(spark, base_dir)
    return models.held_propensity(flags, wh.seller_inputs, P.HELD_MODEL_CUTOFF)


def click_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of experiment sends from the cut-off on, by chance of a click."""
    wh = Warehouse(spark, base_dir)
    sends = email_plans._sends(wh)
    return models.click_propensity(sends, wh.email_events, wh.seller_inputs, P.CLICK_MODEL_CUTOFF)


def conversion_uplift_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer treatment uplift on listing-view conversion."""
    wh = Warehouse(spark, base_dir)
    flags = conv_plans.conversion_window_flags(spark, base_dir)
    return models.conversion_uplift(flags, wh.app_users, wh.seller_inputs, P.CONV_START)
