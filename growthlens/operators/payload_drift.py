"""How the keys and value types of JSON histories change from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import week_start
from growthlens.functions.json_history import is_object, payload_entries


def value_type(value) -> F.Column:
    """The JSON type of a variant: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(value)
    named = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string"}
    kind = F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
    for name, json_type in named.items():
        kind = kind.when(schema == name, json_type)
    return kind.otherwise("number")


def weekly_fields(snapshots: DataFrame, json_col: str = "history_json", at: str = "snapshot_at") -> DataFrame:
    """Per week with entries: field_key, value_type and entries that have such a field; a NULL key stands for entries without any.

    Identical rows of ``snapshots`` count once.  Weeks add up, so stored ones can be kept when new snapshots come.
    """
    entries = snapshots.distinct().select(week_start(at).alias("week_start"), F.explode(payload_entries(json_col)).alias("entry"))
    fields = F.from_json(F.to_json("entry"), "map<string,variant>")
    each = entries.where(is_object("entry")).select("week_start", F.explode_outer(fields).alias("field_key", "value"))
    kind = F.when(F.col("field_key").isNotNull(), F.coalesce(value_type(F.col("value")), F.lit("null")))
    return each.groupBy("week_start", "field_key", kind.alias("value_type")).agg(F.count("*").alias("entries"))


def schema_drift(fields: DataFrame) -> DataFrame:
    """Per week and field, present then or in the week with entries before: entries, change and respelled.

    change is new, lost or kept.  A field is respelled if another key of that
    week differs from it by upper and lower case only.
    """
    weeks = fields.select("week_start").distinct().withColumn("next_week", F.lead("week_start").over(Window.orderBy("week_start")))
    known = fields.where(F.col("field_key").isNotNull())
    before = (known.join(weeks, "week_start").where(F.col("next_week").isNotNull())
              .select(F.col("next_week").alias("week_start"), "field_key", "value_type", F.lit(True).alias("_before")))
    both = known.withColumn("_now", F.lit(True)).join(before, ["week_start", "field_key", "value_type"], "full")
    spellings = (known.groupBy("week_start", F.lower("field_key").alias("_lower"))
                 .agg(F.min("field_key").alias("_first"), F.max("field_key").alias("_last")))
    change = F.when(F.col("_before").isNull(), "new").when(F.col("_now").isNull(), "lost").otherwise("kept")
    other = (F.col("_first") != F.col("field_key")) | (F.col("_last") != F.col("field_key"))
    return (both.withColumn("_lower", F.lower("field_key")).join(spellings, ["week_start", "_lower"], "left")
            .select("week_start", "field_key", "value_type", F.coalesce("entries", F.lit(0)).alias("entries"), change.alias("change"),
                    F.coalesce(other, F.lit(False)).alias("respelled")))
