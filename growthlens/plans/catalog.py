"""Catalog of the bound reports, by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growthlens.plans import conversion, email, identity, inputs, loads, models, offers

MODULES = (email, conversion, inputs, offers, identity, loads, models)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, base_dir)`` report function, keyed by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
