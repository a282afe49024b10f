"""Mixing the documents of several sources to target weights.

The mix is a schedule of slots.  Slot i stands at the golden-ratio point
frac(i * phi), and the sources' cumulative shares of the slots say which source
that point falls to, so that every stretch of the schedule holds the sources in
nearly their target shares.  Each source's documents lie in shuffled order in
one stream, cut into equal blocks; the n-th slot of a source takes its n-th
block, and starts again after the last one.

Large sources have blocks of one size.  A small source has smaller blocks of
its own and more slots for them, so that its share is as exact beside a source
of any size.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens.llm.batches import keep

GOLDEN = 0.6180339887498949
# Blocks that the whole corpus would have if all were of one size.
BLOCKS = 1 << 17
# Blocks that a source has at least, unless it has fewer words.
FEWEST_BLOCKS = 1 << 10
# Cells of the unit interval in which points and sources meet, at least.
CELLS = 1 << 12
# Each source's stream is summed up in so many parts, which tasks share.
PARTS = 1 << 10
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame) -> DataFrame:
    """source, source_size and target: the words the mix should take from each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn.
    They share the size of the whole corpus.  A target stops at three times its
    source's size; what it cannot take goes to the others by weight.  With the
    sources sorted by that limit per unit of weight, the limited ones come
    first, so running sums tell where the sharing ends.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * MOST_REPEATS
    rows = sources.withColumn("weight", weight.cast("double")).withColumn("limit", limit.cast("double"))
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy()
    rows = (rows.withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("total") - before) / rest)
            .withColumn("limited", F.col("limit") <= F.col("weight") * F.col("level")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("limited"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("limited"), F.col("weight"))).over(everything)
    target = F.when(F.col("limited"), F.col("limit")).otherwise(left * F.col("weight") / open_weight)
    return rows.select("source", "source_size", target.alias("target"), "total")


def schedule(targets: DataFrame) -> DataFrame:
    """source_no, position and nth: the slots of the schedule in order, and each one's rank within its source.

    ``targets`` has source_no and wanted, the slots that would meet the
    source's target exactly.  The schedule grows with the number of sources,
    not with their words.
    """
    length = targets.agg(F.count("*").alias("sources"), F.ceil(F.sum("wanted")).alias("slots")).first()
    number = max(CELLS, length["sources"])
    order = W.orderBy("source_no")
    share = F.sum("wanted").over(order) / F.sum("wanted").over(W.partitionBy())
    spans = targets.where("wanted > 0").select("source_no", share.alias("until"))
    spans = spans.withColumn("since", F.coalesce(F.lag("until").over(order), F.lit(0.0)))
    cells = spans.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("since") * number), F.least(F.floor(F.col("until") * number), F.lit(number - 1).cast("bigint")))))
    point = F.col("id") * GOLDEN
    points = targets.sparkSession.range(length["slots"] or 0).select(F.col("id").alias("position"), (point - F.floor(point)).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * number))
    last = F.when(F.col("until") > 1 - 1e-9, F.lit(2.0)).otherwise(F.col("until"))
    hit = points.join(cells, "cell").where((F.col("point") >= F.col("since")) & (F.col("point") < last))
    nth = F.row_number().over(W.partitionBy("source_no").orderBy("position")) - 1
    return hit.select("source_no", "position", nth.cast("bigint").alias("nth"))


def streams(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where each document lies in its source's stream, the sources' blocks, and the slots that take them.

    Documents: doc_id, source, size, source_no, source_size, blocks, target, at
    and start.  Blocks, and one end mark for each source: source_no, block,
    begin, takes (slots that take it) and before (words taken of all earlier
    blocks).  Slots: position, source_no and block.
    """
    sized = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    most = F.greatest(F.ceil(F.col("source_size") * BLOCKS / F.greatest("total", F.lit(1))), F.lit(FEWEST_BLOCKS))
    numbered = keep(source_targets(sized)
                    .withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
                    .withColumn("blocks", F.greatest(F.least(most, "source_size"), F.lit(1)))
                    .withColumn("wanted", F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))))
    # The n-th slot of a source takes its n-th block, and starts again after the last one.
    slots = keep(schedule(numbered).join(F.broadcast(numbered.select("source_no", "blocks")), "source_no")
                 .where(F.col("nth") < F.col("blocks") * MOST_REPEATS)
                 .select("position", "source_no", (F.col("nth") % F.col("blocks")).alias("block")))
    takes = slots.groupBy("source_no", "block").agg(F.count("*").alias("takes"))
    blocks = (numbered.select("source_no", "source_size", "blocks", F.explode(F.sequence(F.lit(0).cast("bigint"), "blocks")).alias("block"))
              .withColumn("begin", F.expr("(block * source_size + blocks - 1) div blocks"))
              .join(takes, ["source_no", "block"], "left").na.fill(0, ["takes"]))
    order = W.partitionBy("source_no").orderBy("block")
    words = (F.lead("begin").over(order) - F.col("begin")) * F.col("takes")
    blocks = blocks.withColumn("words", words).select(
        "source_no", "block", "begin", "takes", F.coalesce(F.sum("words").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    at = F.xxhash64(F.lit(seed), "doc_id")
    rows = (sized.join(numbered, sized["source"].eqNullSafe(numbered["source"]))
            .select("doc_id", sized["source"], "size", "source_no", "source_size", "blocks", "target", at.alias("at"))
            .withColumn("part", F.pmod("at", F.lit(PARTS))))
    # Where each part of a source's stream starts, then where each document does.
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("source_no").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = W.partitionBy("source_no", "part").orderBy("at", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = (rows.join(parts, ["source_no", "part"])
              .withColumn("start", F.col("offset") + F.sum("size").over(within) - F.col("size")).drop("part", "offset"))
    return placed, keep(blocks), slots


def block_of(word: Column) -> Column:
    """The block of its source's stream in which a word lies."""
    # Whole-number division: a double would be off by one at some borders of a very large source.
    return F.call_function("div", word * F.col("blocks"), F.greatest("source_size", F.lit(1)))


def mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    One row per row: doc_id, source, size (words of the text), source_size and
    target of its source, taken (words that the mix takes, repeats counted) and
    copies (how often it takes the block where the document starts).  Texts
    that are null or without words have size 0 and are never taken.  A null
    source is a source; null and repeated doc_ids are documents of their own.
    """
    placed, blocks, _ = streams(docs, seed)
    # No more blocks than BLOCKS, and FEWEST_BLOCKS for each source, whatever the number of words.
    for border, word in (("start", F.col("start")), ("end", F.col("start") + F.col("size"))):
        own = F.broadcast(blocks.select("source_no", F.col("block").alias(f"{border}_block"), F.struct("begin", "takes", "before").alias(f"at_{border}")))
        placed = placed.withColumn(f"{border}_block", block_of(word)).join(own, ["source_no", f"{border}_block"])

    def taken_before(word: Column, at: str) -> Column:
        return F.col(f"{at}.before") + (word - F.col(f"{at}.begin")) * F.col(f"{at}.takes")

    taken = taken_before(F.col("start") + F.col("size"), "at_end") - taken_before(F.col("start"), "at_start")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                         F.when(F.col("size") > 0, F.col("at_start.takes")).otherwise(0).alias("copies"))


def drawn(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` in the order of the mix, each as often as it takes the block where the text starts.

    Texts that are null or without words are left out.  Of rows that repeat a
    doc_id, or have none, all are drawn with the one that comes first.
    """
    placed, _, slots = streams(docs, seed)
    first = (placed.where("size > 0").groupBy(F.col("doc_id").alias("taken_id"))
             .agg(F.min(F.struct(block_of(F.col("start")).alias("block"), "source_no", "at")).alias("p")))
    # As many slots as blocks, three times over at most.
    taken = first.select("taken_id", "p.*").join(F.broadcast(slots), ["source_no", "block"]).select("taken_id", "position", "at")
    # The rows travel as one column, so that theirs can have any names.
    rows = docs.where(word_count(F.col("text")) > 0).select(F.col("doc_id").alias("own_id"), F.struct("*").alias("row"))
    return (rows.join(taken, rows["own_id"].eqNullSafe(taken["taken_id"]))
            .repartitionByRange("position", "at").sortWithinPartitions("position", "at").select("row.*"))
