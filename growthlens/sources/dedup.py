"""De-duplication of raw event exports and snapshot tables.

Raw exports redeliver rows: the same ``event_id`` arrives again with a later
``received_at``.  Snapshots repeat an ``offer_id`` with growing history.
Both are resolved with one keyed aggregate (a single shuffle on the key with
map-side partial aggregation), never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None,
          pick: str) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in cols if c not in keys and c != order]
    # Ordering the struct by ``order`` first and the remaining columns after it
    # makes the choice deterministic even when two copies tie on ``order``.
    packed: Column = F.struct(*[F.col(c) for c in [order, *rest]])
    agg = F.min(packed) if pick == "min" else F.max(packed)
    out = df.select(*keys, order, *rest).groupBy(*keys).agg(agg.alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order, *rest]]).select(*cols)


def first_arrival(df: DataFrame, key: str | Sequence[str] = "event_id", order: str = "received_at",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy with the earliest ``order`` value.

    ``columns`` limits the output (and the shuffle) to the columns a caller
    needs; it must include the key.  Redelivered copies of an event carry
    the same event fields, so any copy gives the same event data; the
    earliest arrival is kept so that arrival-time audits stay exact.
    """
    if columns is not None and order not in columns:
        picked = _pick(df, key, order, [*columns, order], "min")
        return picked.select(*columns)
    return _pick(df, key, order, columns, "min")


def latest_snapshot(df: DataFrame, key: str | Sequence[str] = "offer_id", order: str = "snapshot_at",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the snapshot with the greatest ``order`` value."""
    if columns is not None and order not in columns:
        picked = _pick(df, key, order, [*columns, order], "max")
        return picked.select(*columns)
    return _pick(df, key, order, columns, "max")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once (NULLs compare equal)."""
    return df.distinct()
