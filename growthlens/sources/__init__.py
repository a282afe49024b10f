"""Table reading and raw-event clean-up."""

from growthlens.sources.tables import WAREHOUSE_TABLES, Warehouse, read_table, table_path
from growthlens.sources.dedup import first_arrival, latest_snapshot, distinct_rows

__all__ = [
    "WAREHOUSE_TABLES", "Warehouse", "read_table", "table_path",
    "first_arrival", "latest_snapshot", "distinct_rows",
]
