"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit for each of the 64 bits of its shingles'
hashes, set where more than half of the hashes have it set.  Two documents are
linked when their fingerprints differ in two bits at most.

Links are found by multi-index hashing.  There is a table for each half of the
fingerprints.  If two of them differ in two bits at most, one of their halves
differs in one bit at most.  So each fingerprint looks up the small Hamming ball
around each of its halves, that half and the values one bit away, and what it
finds there is verified by the complete distance.

Near copies can make half a fingerprint so common that its table entry grows with
the data.  Fingerprints that meet in a crowded entry are looked up by both halves
at once: with one bit of each flipped, or none, two of them become the same number.
No more than 65 fingerprints can meet under such a number, and a link from each to
the smallest one there connects them all without listing their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from growthlens.llm.batches import keep, map_batches
from growthlens.operators.identity import connected_components

BITS = 64
LARGEST_DISTANCE = 2
# Fingerprints that an entry of a table may hold before they are told apart by both halves.
MOST_IN_ENTRY = 32
# Shingles hashed at a time, so that a very long text needs little memory.
SHINGLES_AT_A_TIME = 1 << 16


def shingles(words: list[bytes], length: int) -> Iterator[list[bytes]]:
    """The shingles of a word sequence in lists; a shorter sequence is one shingle, an empty one has none."""
    if len(words) <= length:
        yield [b" ".join(words)] if words else []
        return
    for start in range(0, len(words) - length + 1, SHINGLES_AT_A_TIME):
        part = words[start:start + SHINGLES_AT_A_TIME + length - 1]
        yield [b" ".join(s) for s in zip(*(part[i:] for i in range(length)))]


def fingerprint(text: str | None, length: int, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero for a text without words."""
    # bytes.lower() changes A-Z only, bytes.split() parts at ASCII white space only.
    words = (text or "").encode("utf-8").lower().split()
    ones, total = np.zeros(BITS, np.int64), 0
    for part in shingles(words, length):
        hashes = np.frombuffer(b"".join([xxh64_digest(s, seed) for s in part]), np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, length: int, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (bigint) of each row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def make():
        return lambda frame: pd.DataFrame({
            "doc_id": frame["doc_id"], "fingerprint": [fingerprint(t, length, seed) for t in frame["text"]]})

    return map_batches(docs.select("doc_id", "text"), make, f"doc_id {kind}, fingerprint bigint")


def halves(value: Column) -> Column:
    """The keys of a fingerprint in the two tables: one half in place, and the number of the table."""
    low, high = F.lit((1 << 32) - 1), F.lit(-1 << 32)
    return F.array(F.struct(F.lit(0).alias("table"), value.bitwiseAND(low).alias("half")),
                   F.struct(F.lit(1).alias("table"), value.bitwiseAND(high).alias("half")))


def ball(bits: range, set_only: bool = False) -> Column:
    """A fingerprint, and the values that differ from it in one of these bits, or in one of those that it has set."""
    own, one = F.col("fingerprint"), F.lit(1).cast("bigint")
    near = [own.bitwiseXOR(F.shiftleft(one, bit)) for bit in bits]
    if set_only:
        near = [F.when(own.bitwiseAND(value) == value, value) for value in near]
    return F.array_compact(F.array(own, *near))


def far_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) > LARGEST_DISTANCE


def crowded_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints whose halves are common: each has 65 keys, and few can share one."""
    table = prints.select("fingerprint", F.explode(ball(range(BITS))).alias("key"))
    met = table.groupBy("key").agg(F.collect_set("fingerprint").alias("found")).where(F.size("found") > 1)
    return met.select(F.array_min("found").alias("a"), F.explode("found").alias("b"))


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values at most two bits apart."""
    # Each row grows to 66, so even a small table is worth dealing out to all tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = keep(prints.select("fingerprint").distinct().repartition(tasks))
    tables = own.select("fingerprint", F.explode(halves(F.col("fingerprint"))).alias("key")).select("fingerprint", "key.*")
    crowded = keep(tables.groupBy("table", "half").count().where(F.col("count") > MOST_IN_ENTRY).select("table", "half"))

    # Each table is asked for the values around its own half.  Of two halves that differ in one bit, the one that has it
    # asks for the other, so half of the ball will do.
    asked = reduce(DataFrame.unionByName, [
        own.select(F.col("fingerprint").alias("a"), F.explode(ball(range(32 * n, 32 * n + 32), set_only=True)).alias("near"))
        .select("a", F.lit(n).alias("table"), halves(F.col("near"))[n]["half"].alias("half")) for n in (0, 1)])
    entries = tables.join(crowded, ["table", "half"], "left_anti").withColumnRenamed("fingerprint", "b")
    links = asked.join(entries, ["table", "half"]).select("a", "b")
    if not crowded.isEmpty():
        common = asked.join(crowded, ["table", "half"], "left_semi").select(F.col("a").alias("fingerprint")).distinct()
        links = links.unionByName(crowded_links(common))
    return links.where((F.col("a") != F.col("b")) & ~far_apart("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (bigint) and component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  Null, empty and blank texts share the fingerprint zero and
    are linked like others.  Rows without a doc_id are linked too; they get the
    component_id of their group, null if no row there has an id.
    """
    prints = keep(fingerprints(docs, shingle_words, seed))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(distinct.select(F.col("fingerprint").alias("node")), near_links(prints))
    members = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "label").select("fingerprint", "component_id")
    # Copies of one text share a fingerprint; the skewed join splits a large group.
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """The rows of ``docs``, one of each group of near duplicates: that with the smallest doc_id.

    Of rows that repeat a doc_id, one stays.  Rows without a doc_id stay, since
    nothing names them as a copy.
    """
    known = docs.where(docs["doc_id"].isNotNull())
    groups = near_duplicates(known, shingle_words, seed)
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = known.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.unionByName(docs.where(docs["doc_id"].isNull()))
