"""Repair of damaged conversations, with as few and as cheap edits as possible.

A sound conversation has an optional system turn and then user and assistant in
turn, or no turns at all.  A weighted grammar says what each row may become: it
is kept, gets another role, or is deleted, and empty turns may be inserted
anywhere.  Its symbols are pairs (x, y), "rows that lead from x to y", where x
and y are what the repaired conversation ends with before and after them:
nothing, system, user or assistant.  The grammar is in Chomsky normal form:
(x, z) becomes (x, y) and (y, z), or (x, y) becomes one row.

A cell holds the cheapest (cost, edits) of every symbol over a span of rows.
Cells are combined bottom-up by span length.  Any split of a span gives the same
cell with this grammar, so spans double in length and each is split once.  Cells
hold letters only; the texts stay where they are, so a conversation may be of any
length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import WHITE_SPACE
from growthlens.llm.batches import keep, map_batches

DELETE, INSERT, RENAME, UNFINISHED = 2, 5, 1, 5
# What may follow what: 0 is the start.
FOLLOWS = {"0": "su", "s": "u", "u": "a", "a": "u"}
ENDS = "0a"
ROLES = {"u": "user", "a": "assistant"}
# Rows of a conversation that are gathered at a time, as a power of two.
BLOCK_BITS = 12

Cell = dict[tuple[str, str], tuple[int, str]]


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that lie side by side.

    Of equal costs the first edits in ASCII order win.  That holds for the
    parts too, as no edits of a span begin with others that cost the same.
    """
    found: Cell = {}
    for (x, y), (cost, edits) in left.items():
        for (start, z), (more, rest) in right.items():
            if y == start and ((x, z) not in found or (cost + more, edits + rest) < found[x, z]):
                found[x, z] = cost + more, edits + rest
    return found


# What insertions alone lead to: nothing, one turn, or a user and an assistant.
INSERTED: Cell = {(x, x): (0, "") for x in FOLLOWS}
INSERTED |= {(x, y): (INSERT, "I") for x in FOLLOWS for y in FOLLOWS[x] if y in ROLES}
INSERTED = join(INSERTED, INSERTED)


@lru_cache(None)
def row_cell(initial: str, fault: str) -> Cell:
    """The cell of one row, with insertions on both sides."""
    cell: Cell = {(x, x): (DELETE, "D") for x in FOLLOWS}
    if fault not in "bd":
        extra = UNFINISHED * (fault == "t")
        for x, following in FOLLOWS.items():
            for y in following:
                if y == initial:
                    cell[x, y] = extra, "K"
                elif y in ROLES:
                    cell[x, y] = extra + RENAME, "R"
    return join(join(INSERTED, cell), INSERTED)


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) that repair a conversation of two letters a row: initial of its role, and fault."""
    cells = [row_cell(*rows[i:i + 2]) for i in range(0, len(rows), 2)] or [INSERTED]
    while len(cells) > 1:
        cells = [join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0]["0", end] for end in ENDS if ("0", end) in cells[0])


def repaired_turns(rows: str, edits: str) -> list[str]:
    """For each row, the turns that come of it, in order.

    k is the row with its role, U or A the row as user or assistant, and u or a
    an inserted turn.  Insertions come with the row after them, the last ones
    with the row before.
    """
    turns, waiting, state, initials = [], "", "0", iter(rows[::2])
    for edit in edits:
        expected = "a" if state == "u" else "u"
        if edit == "I":
            waiting, state = waiting + expected, expected
            continue
        initial = next(initials)
        if edit != "D":
            state = initial if edit == "K" else expected
            waiting += "k" if edit == "K" else expected.upper()
        turns.append(waiting)
        waiting = ""
    if waiting:
        turns[-1] += waiting
    return turns


@lru_cache(20_000)
def judged(rows: str) -> tuple[int, int, int, int, int, str, list[str]]:
    """blank, duplicate, truncated, illegal, cost, edits and repaired turns of a conversation."""
    initials, faults = rows[::2], rows[1::2]
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    cost, edits = cheapest_edits(rows)
    return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, repaired_turns(rows, edits)


def ordered_rows(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` numbered by conversation and turn; of equal turns, by role and text."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Ranges split long conversations, and the numbers go on from task to task.
    return keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))


def lettered(rows: DataFrame) -> DataFrame:
    """conv_id and its blocks of rows (first ``at``, and two letters a row), in order."""
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("at").alias("at"))
    marked = rows.join(first.select("at", F.lit(True).alias("new")), "at", "left")
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (F.when(last == "", "b").when(F.col("new").isNull(), "d").when(~last.isin(".", "!", "?"), "t").otherwise(" "))
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)
    # A block's rows lie side by side, so its first number gives all others.
    blocks = (marked.select("conv_id", "at", letters.alias("letters")).groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"))
              .agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "letters"))).alias("rows")))
    block = F.struct("first", F.array_join("rows.letters", "").alias("letters"))
    return blocks.select("conv_id", block.alias("block")).groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with the conversations in ``turns`` (conv_id, turn, role, text), and their repaired turns.

    The first table has a row per conversation: conv_id, gaps (turn numbers that
    are missing), blank, duplicate and truncated (rows by their first fault),
    illegal (neighbours whose roles don't fit), cost and audit (the edits'
    initials).  The second has a row per repaired turn: conv_id, at and part
    (their order), role and text.  Blank and repeated rows are always deleted.

    Null roles and texts count as empty, null turns come first, and rows with
    a null conv_id are one conversation.
    """
    rows = ordered_rows(turns)
    kind = rows.schema["conv_id"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def make():
        def judge(frame: pd.DataFrame) -> pd.DataFrame:
            out = []
            for conv_id, blocks in zip(frame["conv_id"], frame["blocks"]):
                *found, each = judged("".join(b["letters"] for b in blocks))
                edited, start = [], 0
                for b in blocks:
                    end = start + len(b["letters"]) // 2
                    edited.append({"first": b["first"], "turns": each[start:end]})
                    start = end
                out.append((conv_id, *found, edited))
            return pd.DataFrame(out, columns=["conv_id", *counts, "audit", "edited"])

        return judge

    schema = (f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, "
              "edited array<struct<first:bigint,turns:array<string>>>")
    found = keep(map_batches(lettered(rows), make, schema))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = found.join(gaps, found["conv_id"].eqNullSafe(gaps["conv_id"])).select(
        found["conv_id"], F.col("gaps").cast("bigint").alias("gaps"), *counts, "audit")

    edits = found.select(F.explode("edited").alias("b")).select("b.first", F.posexplode("b.turns").alias("place", "turns"))
    edits = edits.where("turns != ''").select((F.col("first") + F.col("place")).alias("at"), "turns")
    made = rows.join(edits, "at").select("conv_id", "at", "role", "text", F.posexplode(F.split("turns", "")).alias("part", "turn"))
    role = F.when(F.col("turn") == "k", F.col("role")).when(F.lower("turn") == "u", ROLES["u"]).otherwise(ROLES["a"])
    text = F.when(F.col("turn").isin("u", "a"), "").otherwise(F.col("text"))
    return report, made.select("conv_id", "at", "part", role.alias("role"), text.alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of its repaired turns, each written ``role:text``, joined by line breaks.

    A digest needs a conversation's bytes in order, so they pass through one
    task, which holds no more than a batch of them.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        target = pa.schema([("conv_id", batch_type), ("sha256", pa.string())])
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), target)], schema=target)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch_type), pa.array([state.hexdigest()])], schema=target)

    from pyspark.sql.pandas.types import to_arrow_type

    batch_type = to_arrow_type(turns.schema["conv_id"].dataType)
    lines = turns.select("conv_id", "at", "part", F.concat_ws(":", "role", "text").alias("line"))
    order = ["conv_id", "at", "part"]
    return lines.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "line").mapInArrow(run, f"conv_id {kind}, sha256 string")
