"""What happened after or before, for very many moments and events of the same key.

Looking up events by time means sorting a key's times, and one shared inbox can own
a tenth of all of them.  Times are therefore compared within one minute only.  All
other minutes of the day, and all other days, are represented by their totals, so a
busy inbox is spread over as many small groups as it has minutes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How totals of a minute's rest, of other minutes and of other days go together; NULL is nothing.
TOGETHER = {"min": F.least, "max": F.greatest, "sum": lambda *parts: sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))}


def totals_over_time(line: DataFrame, key: str, at: str, totals: Mapping[str, tuple[str, str]], wanted: Column, later: bool = True) -> DataFrame:
    """The rows of ``line`` for which ``wanted`` holds, with totals over all rows of their key at the same time or later.

    ``totals`` maps a new column to (min, max or sum, column).  With ``later``
    off, rows at the same time or earlier count instead.
    """
    order = F.desc if later else F.asc
    past = {"_day": F.to_date(at), "_minute": F.date_trunc("minute", at)}
    line = line.withColumns(past)
    minutes = line.groupBy(key, "_day", "_minute").agg(*[getattr(F, how)(c).alias(name) for name, (how, c) in totals.items()])
    days = minutes.groupBy(key, "_day").agg(*[getattr(F, how)(name).alias(name) for name, (how, _) in totals.items()])

    def others(rows: DataFrame, within: list[str], unit: str) -> DataFrame:
        frame = Window.partitionBy(*within).orderBy(order(unit)).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({f"{unit}_{name}": getattr(F, how)(name).over(frame) for name, (how, _) in totals.items()}).drop(*totals)

    outside = others(minutes, [key, "_day"], "_minute").join(others(days, [key], "_day"), [key, "_day"]).drop("_day")
    # This frame includes all rows of the same time.
    own = Window.partitionBy(key, "_minute").orderBy(order(at))
    line = line.withColumns({name: getattr(F, how)(c).over(own) for name, (how, c) in totals.items()}).where(wanted)
    found = {name: TOGETHER[how](F.col(name), F.col(f"_minute_{name}"), F.col(f"_day_{name}")) for name, (how, _) in totals.items()}
    return line.drop("_day").join(outside, [key, "_minute"]).withColumns(found).drop("_minute", *[f"_{u}_{n}" for u in ("minute", "day") for n in totals])


def next_times(moments: DataFrame, key: str, at: str, events: DataFrame, event_at: str, name: str) -> DataFrame:
    """``moments`` with ``name``, the time of the key's first event at or after ``at``; NULL if there is none.

    ``events`` holds ``key`` and ``event_at``.  Repeated events change nothing.
    """
    asked = moments.where(F.col(at).isNotNull()).select(key, at).distinct()
    known = events.where(F.col(event_at).isNotNull()).select(key, F.col(event_at).alias(at), F.col(event_at).alias("_event")).distinct()
    line = asked.unionByName(known, allowMissingColumns=True)
    found = totals_over_time(line, key, at, {name: ("min", "_event")}, F.col("_event").isNull())
    return moments.join(found.drop("_event"), [key, at], "left")
