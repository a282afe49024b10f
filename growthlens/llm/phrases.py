"""Phrases of two to four words that belong together, ranked within each language.

A phrase is scored by how often it occurs against its two parts, at the cut
where that is lowest: ``floor(2000000 * count / (left + right))``.  The search is
best-first branch and bound.  Phrases grow word by word, and no phrase occurs
more often than a part of it.  So a prefix that occurs c times, of a first word
that occurs f times, can't grow into one that scores above
``2000000 * c / (f + c)``; the same holds for suffixes and last words.

Each round expands the pairs whose bound reaches a level, in one pass over the
texts, and lowers the level for the next.  A language is settled when enough
phrases that no longer one replaces score at its level or above, since whatever
was not expanded scores lower.

Words are compared by 64-bit hashes, which are checked to be unique.  What the
passes must know of the words and pairs worth counting fits into bit tables of a
fixed size.  A crowded table only lets more be counted than is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from growthlens.llm.batches import keep, small_batches

FEWEST = 30
TOP = 2000
SCALE = 2_000_000
# A phrase gives way to a longer one with at least this share of its occurrences, in percent.
REPLACED_AT = 80
# Bits of a table that says what is worth counting: 8 MB.
TABLE_BITS = 1 << 26
BATCH_BYTES = 8 << 20
# Words whose hashes a task remembers for each language.
REMEMBERED = 200_000
# The first level is the score of the pair at this many times the wanted rank; later rounds go deeper by the second factor.
FIRST_DEPTH, DEEPER = 2, 8

# A-Z become lower case; whatever ends a piece becomes a full stop.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
WORDS = ["w1", "w2", "w3", "w4"]


def tokens(texts: list[str | None]) -> list[bytes]:
    """The words of some texts in order, with a full stop wherever a piece ends."""
    return "\n".join(t or "" for t in texts).encode().translate(PLAIN).replace(b".", b" . ").split()


class Codes(dict):
    """Hashes of a language's words; 0 stands for the end of a piece."""

    def __init__(self, lang: str, seed: int) -> None:
        super().__init__({b".": 0})
        self.seed = xxh64_intdigest(lang.encode(), seed)

    def __missing__(self, word: bytes) -> int:
        code = xxh64_intdigest(word, self.seed) or 1
        if len(self) < REMEMBERED:
            self[word] = code
        return code


def count_in_tasks(docs: DataFrame, seed: int, count: Callable[[str, list[bytes], Codes], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``count`` to the tokens of each language in small batches of ``docs`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = lru_cache(8)(lambda lang: Codes(lang, seed))
        for frame in small_batches(batches, BATCH_BYTES):
            for lang, texts in frame.groupby("lang")["text"]:
                yield pa.RecordBatch.from_pandas(count(lang, tokens(list(texts)), codes(lang)), preserve_index=False)

    return docs.mapInArrow(run, schema)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """lang, word, code and n: how often each word occurs in its language."""

    def count(lang: str, found: list[bytes], codes: Codes) -> pd.DataFrame:
        n = Counter(found)
        n.pop(b".", None)
        return pd.DataFrame({"lang": [lang] * len(n), "word": [w.decode() for w in n], "n": np.fromiter(n.values(), np.int64, len(n)),
                             "code": np.fromiter(map(codes.__getitem__, n), np.uint64, len(n)).view(np.int64)})

    rows = count_in_tasks(docs, seed, count, "lang string, word string, n bigint, code bigint")
    return rows.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def known_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """The word counts, and the first seed under which no two words share a hash."""
    seed = 0
    while True:
        words = keep(count_words(docs, seed))
        if words.groupBy("code").count().where("count > 1").isEmpty():
            return words, seed
        seed += 1


def pair_hash(a, b):
    """One number for two neighbouring words, in numpy."""
    return a ^ (b << np.uint64(1)) ^ (b >> np.uint64(63))


def pair_column() -> Column:
    """The same number as a column."""
    return F.col("w1").bitwiseXOR(F.shiftleft("w2", 1)).bitwiseXOR(F.shiftrightunsigned("w2", 63))


def bit_table(rows: DataFrame, value: Column):
    """Broadcast a table of TABLE_BITS bits in which those of all values are set."""
    bits = (rows.select(value.bitwiseAND(F.lit(TABLE_BITS - 1)).alias("value"))
            .groupBy(F.shiftright("value", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(value & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS >> 6, np.uint64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(table)


def holds(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values have their bit set in a table."""
    at = values & np.uint64(len(table) * 64 - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def counted(codes: np.ndarray, starts: np.ndarray, length: int) -> pd.DataFrame:
    """How often each phrase of ``length`` words begins at one of ``starts``."""
    rows = pd.DataFrame({w: codes[starts + i].view(np.int64) for i, w in enumerate(WORDS[:length])})
    return rows.groupby(WORDS[:length], sort=False).size().reset_index(name="n")


def count_pairs(docs: DataFrame, words: DataFrame, seed: int) -> DataFrame:
    """w1, w2 and n of all neighbouring words that occur together often enough."""
    frequent = bit_table(words.where(F.col("n") >= FEWEST), F.col("code"))

    def count(lang: str, found: list[bytes], codes: Codes) -> pd.DataFrame:
        own = np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))
        good = (own != 0) & holds(frequent.value, own)
        return counted(own, np.flatnonzero(good[:-1] & good[1:]), 2)

    rows = count_in_tasks(docs, seed, count, "w1 bigint, w2 bigint, n bigint")
    return rows.groupBy("w1", "w2").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def grow(docs: DataFrame, pairs: DataFrame, seed: int) -> DataFrame:
    """w1 to w4 (0 if absent) and n of the longer phrases that a round has to know.

    ``pairs`` says which pairs are good prefixes and good suffixes.  Counted is
    each phrase that begins and ends with such pairs, and those that contain or
    complete one of these.
    """
    tables = [bit_table(rows, pair_column()) for rows in (pairs, pairs.where("prefix"), pairs.where("suffix"))]

    def count(lang: str, found: list[bytes], codes: Codes) -> pd.DataFrame:
        own = np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))
        pair = pair_hash(own[:-1], own[1:])
        known, prefix, suffix = (holds(t.value, pair) for t in tables)
        known &= (own[:-1] != 0) & (own[1:] != 0)
        three = known[:-1] & known[1:] & (prefix[:-1] | suffix[1:])
        a, b, c = slice(None, -2), slice(1, -1), slice(2, None)
        four = known[a] & known[b] & known[c] & ((suffix[c] & (prefix[a] | prefix[b])) | (prefix[a] & suffix[b]))
        # All columns stay integers, since a missing value would turn hashes into rounded floats.
        rows = pd.concat([counted(own, np.flatnonzero(three), 3).assign(w4=0), counted(own, np.flatnonzero(four), 4)])
        return rows[[*WORDS, "n"]]

    rows = count_in_tasks(docs, seed, count, "w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint")
    return rows.groupBy(WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def reaches(n, left, right, level) -> Column:
    """Whether a phrase that occurs n times could score ``level`` with such parts."""
    return F.col(n).cast("decimal(20,0)") * SCALE >= F.col(level) * (F.col(left) + F.col(right)).cast("decimal(20,0)")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (phrase, a) with l, r and score of their lowest cut; those with an uncounted part are left out."""
    cut = F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut")
    cuts = phrases.select("phrase", "a", cut)
    cuts = cuts.withColumns({"left": F.slice("phrase", 1, F.col("cut")), "right": F.slice("phrase", F.col("cut") + 1, 4)})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("phrase").alias(side), F.col("n").alias(name)), side, "left")
    score = F.expr(f"(cast(a as decimal(20,0)) * {SCALE}) div cast(l + r as decimal(20,0))")
    best = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"),
                                           F.bool_and(score.isNotNull()).alias("whole"))
    return best.where("whole").select("phrase", "a", "best.l", "best.r", "best.score")


def survivors(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` without those that a phrase longer by one word nearly always contains.

    If a still longer one does, so does one between them.
    """
    longer = counts.where(F.size("phrase") > 2)
    ends = F.array(F.slice("phrase", 1, F.size("phrase") - 1), F.slice("phrase", 2, 3))
    within = longer.select("n", F.explode(ends).alias("phrase")).groupBy("phrase").agg(F.max("n").alias("longest"))
    kept = F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * REPLACED_AT)
    return phrases.join(within, "phrase", "left").where(kept).drop("longest")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language of ``docs`` (lang, text).

    lang, rank (from 1), phrase, a (its occurrences), l and r (those of its
    parts), n (all words of the language) and score.  Equal scores are ordered
    by a, then by the phrase's bytes.  A null language is ``und``; null and
    empty texts have no words.  Repeated rows count again.  Languages without a
    phrase that occurs often enough have no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, seed = known_words(docs)
    frequent = words.where(F.col("n") >= FEWEST).select("lang", "word", "code", "n")
    ends = frequent.select(F.col("code").alias("w2"), F.col("n").alias("f2"))
    pairs = keep(count_pairs(docs, words, seed)
                 .join(frequent.select("lang", F.col("code").alias("w1"), F.col("n").alias("f1")), "w1").join(ends, "w2")
                 .withColumn("score", F.expr(f"(cast(n as decimal(20,0)) * {SCALE}) div cast(f1 + f2 as decimal(20,0))")))
    short = frequent.select(F.array("code").alias("phrase"), "n").unionByName(pairs.select(F.array("w1", "w2").alias("phrase"), "n"))

    parts, open_pairs, depth = [], pairs, FIRST_DEPTH * top
    while not open_pairs.isEmpty():
        order = W.partitionBy("lang").orderBy(F.desc("score"), "w1", "w2")
        first = open_pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= depth)
        levels = keep(first.groupBy("lang").agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("level")))
        bounded = open_pairs.join(F.broadcast(levels), "lang").select(
            "w1", "w2", reaches("n", "f1", "n", "level").alias("prefix"), reaches("n", "f2", "n", "level").alias("suffix"))
        bounded = keep(pairs.select("w1", "w2").join(bounded, ["w1", "w2"], "left").na.fill(False))
        grown = grow(docs, bounded, seed).select(F.filter(F.array(WORDS), lambda w: w != 0).alias("phrase"), "n")
        counts = keep(short.unionByName(grown))
        found = scored(counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a"), counts)
        lang = frequent.select("lang", F.col("code").alias("first"))
        found = found.withColumn("first", F.col("phrase")[0]).join(lang, "first").drop("first")
        found = found.join(F.broadcast(levels), "lang").where(F.col("score") >= F.col("level"))
        found = keep(survivors(found, counts))
        enough = levels.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
        settled = keep(enough.where((F.col("level") == 0) | (F.col("found") >= top)).select("lang"))
        parts.append(found.join(settled, "lang", "left_semi"))
        open_pairs, depth = keep(open_pairs.join(settled, "lang", "left_anti")), depth * DEEPER

    if not parts:
        empty = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
        return docs.sparkSession.createDataFrame([], empty)
    return ranked(reduce(DataFrame.unionByName, parts), words, top)


def ranked(found: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """Spell the phrases out and number the best of each language."""
    spelt = (found.select("lang", "phrase", F.posexplode("phrase").alias("place", "code"))
             .join(words.select("code", "word"), "code").groupBy("lang", F.col("phrase").alias("codes"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")))
    spelt = spelt.select("codes", F.array_join("words.word", " ").alias("text"))
    rows = found.join(spelt, found["phrase"] == spelt["codes"]).select("lang", F.col("text").alias("phrase"), "a", "l", "r", "score")
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # Compared before the cast, so that Spark cuts each task's rows to ``top`` before a language's meet.
    rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("bigint"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
