"""Dealing documents to weighted shards by rendezvous hashing.

Every shard draws a number for every key, from a hash of both and the shard's
weight, and the highest one gets the key.  A key's shard thus depends on nothing
but the key and the shards.  With one more shard, only the keys that it wins
move; with one less, only its own do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens.llm.batches import keep

# What a stored document needs besides its text.
BYTES_PER_RECORD = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins ``key``; each gets keys in proportion to its weight.

    For a hash u that is uniform over (0, 1), ``-weight / ln(u)`` is highest for
    a shard with a probability that is its share of all weights.
    """
    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / float(1 << 52)
        return F.struct((-weight / F.ln(uniform)).alias("drawn"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw))["shard"]


def document_key(docs: DataFrame) -> Column:
    """A document's id as text; without an id, a digest of its text, so that such rows spread out."""
    return F.coalesce(docs["doc_id"].cast("string"), F.sha2(F.coalesce(docs["text"], F.lit("")), 256))


def assign(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard, slot and grown_shard.

    size is the bytes that the document takes.  slot numbers a shard's documents
    from 0, in an order that depends on their keys only.  grown_shard is the
    shard among the weights ``grown``, null without them.  Null and empty texts
    have no bytes; rows that share a doc_id share a shard.
    """
    key, text = document_key(docs), F.coalesce(docs["text"], F.lit(""))
    rows = keep(docs.select(
        "doc_id", (F.octet_length(text) + BYTES_PER_RECORD).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, weights).alias("shard"), F.xxhash64(key).alias("at"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard")))
    # Sorted ranges split large shards over many tasks; a shard's slots go on from range to range.
    order = ["shard", "at", "doc_id", "size", "text_crc32"]
    placed = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33)
    ranges = placed.groupBy("shard", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = W.partitionBy("shard").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.select("shard", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One row per task and shard that meet, so no more than tasks and shards together.
    return (placed.withColumn("task", task).join(F.broadcast(ranges), ["shard", "task"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], column: str = "shard") -> None:
    """Write ``docs`` with all columns into a folder per shard, ``path/<column>=<number>``.

    A large shard is written by several tasks.  ``column`` must not be a column of ``docs``.
    """
    if column in docs.columns:
        raise ValueError(f"The documents have a column {column} already; name another one for the shard")
    dealt = docs.withColumn(column, shard_of(document_key(docs), weights))
    dealt.hint("rebalance", column).write.partitionBy(column).parquet(path)
