"""growthlens: product-growth analytics for a home-selling business, on Spark.

Every operator takes DataFrames and plain parameters and returns a DataFrame
built from Spark's own column expressions, so Catalyst can prune columns,
push filters into the Parquet scan and plan the joins.  The packages are:

- ``sources``   reading the warehouse tables and first-arrival de-duplication
- ``functions`` reusable column expressions (rounding, weeks, JSON history)
- ``operators`` the analyses: experiments, rollups, funnels, offers, audits
- ``plans``     bound queries: operators applied to a table folder with the
                business parameters of each report
- ``sinks``     writing result and side tables to a shared folder
- ``streaming`` Structured Streaming versions of the daily counters
- ``loads``     batch loads with validation, quarantine and idempotent reruns
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming", "loads"]
