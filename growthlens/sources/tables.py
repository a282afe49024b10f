"""Reading the warehouse tables.

Each table is one Parquet dataset under a base folder.  Reads are lazy and
untyped beyond what the files carry; column pruning and predicate pushdown
happen when an operator selects and filters, so a query that uses two
columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The warehouse tables this library reads.
WAREHOUSE_TABLES = (
    "markets", "seller_inputs", "leads", "assessments", "seller_offers",
    "email_events", "decisions", "app_users", "web_accounts", "page_views",
    "address_typing", "buyer_offers", "report_periods",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    path = os.path.join(base_dir, f"{name}.parquet")
    if "://" not in base_dir and not os.path.exists(path):
        alt = os.path.join(base_dir, name)
        if os.path.exists(alt):
            return alt
    return path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


class Warehouse:
    """Lazy accessor for the tables of one folder: ``wh.seller_inputs``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
