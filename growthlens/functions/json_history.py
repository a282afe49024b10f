"""Expressions over JSON history payloads stored as text.

Buyer offers carry their agent history as a JSON array of objects
``{_id, created_at, buyer_agent_id, canceled}``.  Payloads arrive dirty:
SQL NULL, JSON ``null``, ``{}``, scalars, truncated text and entries with
missing or differently spelled keys.  Parsing uses Spark's variant type, so
nothing leaves the JVM and malformed text yields NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.functions.columns import col_of

# Payload shapes reported by the history audit.
SHAPES = ("null", "malformed", "empty_array", "array", "object", "scalar")

# Wall-clock part of an ISO-like timestamp: date, optional time, optional
# fraction (first six digits kept); any zone suffix after it is ignored.
_WALL_CLOCK = r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(?:\.(\d{1,6})\d*)?)?"


def parse_payload(text) -> Column:
    """Variant value of a JSON text column; NULL for SQL NULL or malformed text."""
    return F.try_parse_json(col_of(text))


def payload_valid(text) -> Column:
    """False only when the text is present but is not valid JSON."""
    t = col_of(text)
    return t.isNull() | parse_payload(t).isNotNull()


def payload_shape(text) -> Column:
    """One of ``SHAPES`` for a JSON text column."""
    t = col_of(text)
    v = parse_payload(t)
    schema = F.schema_of_variant(v)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("malformed"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema.startswith("ARRAY"),
              F.when(F.size(F.try_variant_get(v, "$", "array<variant>")) == 0, F.lit("empty_array"))
              .otherwise(F.lit("array")))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("scalar"))
    )


def payload_entries(text) -> Column:
    """The elements of a JSON array payload as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(parse_payload(col_of(text)), "$", "array<variant>")


def is_object(entry) -> Column:
    return F.coalesce(F.schema_of_variant(col_of(entry)).startswith("OBJECT"), F.lit(False))


def has_key(entry, key: str) -> Column:
    """True when the entry is an object holding ``key`` (exact case), even as JSON null."""
    return is_object(entry) & F.variant_get(col_of(entry), f"$.{key}", "variant").isNotNull()


def entry_text(entry, key: str) -> Column:
    return F.try_variant_get(col_of(entry), f"$.{key}", "string")


def entry_bool(entry, key: str) -> Column:
    return F.try_variant_get(col_of(entry), f"$.{key}", "boolean")


def wall_clock_timestamp(text) -> Column:
    """Parse ISO-like text to a zone-less timestamp, keeping the wall clock.

    ``2024-01-14T16:01:19.657Z``, ``2024-01-14T09:01:19-07:00`` and
    ``2024-01-14 16:01:19`` all keep their written fields; a ``Z`` or an
    offset is dropped, not applied.  Unparseable text gives NULL.
    """
    t = col_of(text)
    day = F.regexp_extract(t, _WALL_CLOCK, 1)
    clock = F.regexp_extract(t, _WALL_CLOCK, 2)
    frac = F.regexp_extract(t, _WALL_CLOCK, 3)
    stamp = F.concat(
        day,
        F.when(clock != "", F.concat(F.lit(" "), clock)).otherwise(F.lit("")),
        F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
    )
    return F.when(day != "", stamp.try_cast(T.TimestampNTZType()))
