"""Sharding, common phrases and conversation repair, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from growthlens.llm import conversations, phrases, sharding


def test_shards_keep_most_keys_when_one_is_added(spark):
    r = random.Random(1)
    rows = [(i, "word " * r.randrange(9), "x") for i in range(3000)] + [(3000 + i, "the same", "x") for i in range(1500)]
    rows += [(9, "again", "x"), (None, "no id", "x"), (None, None, "x"), (8000, "", "x"), (8001, "é" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5)
    weights = [1.0, 1.0, 2.0, 4.0]
    got = sharding.assign(docs, weights, [*weights, 2.0]).collect()
    assert sorted((str(g.doc_id), g.size, g.text_crc32) for g in got) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    number = Counter(g.shard for g in got)
    for shard, weight in enumerate(weights):
        assert number[shard] == pytest.approx(len(rows) * weight / 8, rel=0.1)
        assert sorted(g.slot for g in got if g.shard == shard) == list(range(number[shard]))
    moved = [g for g in got if g.grown_shard != g.shard]
    assert {g.grown_shard for g in moved} == {4} and len(moved) == pytest.approx(len(rows) / 5, rel=0.15)
    # Other rows and another distribution change nothing but slots.
    fewer = sharding.assign(docs.where("doc_id % 3 = 0").repartition(2), weights).collect()
    assert {(g.doc_id, g.shard) for g in fewer} <= {(g.doc_id, g.shard) for g in got} and fewer[0].grown_shard is None
    assert sorted(map(str, sharding.assign(docs.repartition(3), weights, [*weights, 2.0]).collect())) == sorted(map(str, got))
    assert sharding.assign(docs.where("doc_id < 0"), weights).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(200)] + [(None, None, "x")], "doc_id long, text string, source string")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, [1.0, 1.0, 1.0])
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2}
    with pytest.raises(ValueError):
        sharding.write_shards(docs, path, [1.0], column="text")


def plain_phrases(rows, fewest: int, top: int) -> set[tuple]:
    """Count every phrase, score every candidate at every cut, and look into every longer candidate."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            for length in range(1, 5):
                own.update(zip(*[words[i:] for i in range(length)]))
    out = set()
    for lang, own in counts.items():
        total = sum(n for p, n in own.items() if len(p) == 1)
        candidates = {p: n for p, n in own.items() if len(p) > 1 and n >= fewest}
        inside = {p[i:j] for p, n in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if p[i:j] != p and 100 * n >= 80 * candidates[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_phrases_equal_a_full_count(spark, monkeypatch, top):
    """Small ranks make the search stop early; a small table lets many pairs share a bit."""
    monkeypatch.setattr(phrases, "FEWEST", 6)
    monkeypatch.setattr(phrases, "TABLE_BITS", 1 << 9)
    r, rows = random.Random(top), []
    for _ in range(500):
        words = [r.choice(["of the", "New York City", "a b c d e", "ça va", "x\x85y", "ha ha ha", "\t", f"w{r.randrange(30)}", f"w{r.randrange(9)}"])
                 for _ in range(r.randrange(12))]
        rows.append((r.choice(["en", "en", "en", "fr", None, "und"]), r.choice([" ", " ", ", ", "  "]).join(words)))
    rows += [("de", "x y " * 3000), ("en", None), ("en", ""), ("es", "too rare")] + [("en", "one shared line of words")] * 7
    docs = spark.createDataFrame([(*row, 1, "n") for row in rows], "lang string, text string, n int, word string").repartition(4)
    assert {tuple(p) for p in phrases.collocations(docs, top).collect()} == plain_phrases(rows, 6, top)
    assert phrases.collocations(docs.where("n = 0")).count() == 0


def all_repairs(rows: str):
    """Every way to keep, rename or delete each row with up to two insertions at each place: (cost, edits)."""
    pairs = [rows[i:i + 2] for i in range(0, len(rows), 2)]
    for edits in itertools.product("KRD", repeat=len(pairs)):
        if any(e != "D" and fault in "bd" for e, (_, fault) in zip(edits, pairs)):
            continue
        for gaps in itertools.product(range(3), repeat=len(pairs) + 1):
            letters = "I" * gaps[0] + "".join(e + "I" * g for e, g in zip(edits, gaps[1:]))
            kept = iter([i if e == "K" else "[ua]" for e, (i, _) in zip(edits, pairs) if e != "D"])
            pattern = [("[ua]" if e == "I" else next(kept)) for e in letters if e != "D"]
            # Roles that insertions and renamings may take, in the order a sound conversation has.
            start = 1 if pattern[:1] == ["s"] else 0
            if all(p in ("[ua]", "ua"[i % 2]) for i, p in enumerate(pattern[start:])) and len(pattern[start:]) % 2 == 0 \
                    and (len(pattern) != 1 or not start):
                cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in letters)
                yield cost + sum(5 for e, (_, fault) in zip(edits, pairs) if e != "D" and fault == "t"), letters


def test_cheapest_edits_equal_all_repairs():
    r = random.Random(3)
    for _ in range(250):
        rows = "".join(r.choice("suuaa-") + r.choice("    tbd") for _ in range(r.randrange(5)))
        assert conversations.cheapest_edits(rows) == min(all_repairs(rows)), rows


def plain_turns(rows: list[tuple]) -> tuple:
    """Faults of one conversation's rows, and what is left after its edits."""
    rows = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", (x[2] or "").encode()))
    seen, letters = set(), ""
    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\r\f\v")
        letters += role[:1] if role[:1] in tuple("sua") else "-"
        letters += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else " "
        seen.add((role, text))
    cost, edits = min(all_repairs(letters))
    left, lines = iter(rows), []
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            after = lines[-1][:1] if lines else ""
            lines.append(f"{role if edit == 'K' else 'assistant' if after == 'u' else 'user'}:{text}")
    turns = {t for t, *_ in rows if t is not None}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters[::2], letters[2::2]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, letters[1::2].count("b"), letters[1::2].count("d"),
            letters[1::2].count("t"), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


@pytest.mark.parametrize("block_bits", [0, 12])
def test_repaired_conversations_equal_a_plain_version(spark, monkeypatch, block_bits):
    """Made-up chat turns, many of them broken on purpose."""
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    r, rows = random.Random(7), []
    for conv in range(150):
        for turn in range(r.randrange(1, 5)):
            role = r.choice(["user", "assistant", "assistant", "system", None, "", "tool"])
            rows.append((conv, r.choice([turn, turn, turn + 2, None]), role, r.choice(["Hello.", "Bye!", "open", " \n", None, "Ça va ? ", f"{turn}."])))
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "conv_id long, turn long, role string, text string, at int, part int")
    report, turns = conversations.repair(frame.repartition(6))
    hashes = {h.conv_id: h.sha256 for h in conversations.digests(turns).collect()}
    got = {g.conv_id: (*g[1:], hashes.get(g.conv_id)) for g in report.collect()}
    assert got == {conv: plain_turns([row[1:] for row in rows if row[0] == conv]) for conv in range(150)}


def test_one_very_long_conversation(spark):
    rows = spark.range(60_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text")
    report, turns = conversations.repair(rows.where("turn != 31000"))
    assert [tuple(r) for r in report.collect()] == [(7, 1, 0, 0, 0, 1, 2, "K" * 30_999 + "D" + "K" * 28_999)]
    lines = [f"{'assistant' if i % 2 else 'user'}:Line {i}." for i in range(60_000) if i not in (30_999, 31_000)]
    assert conversations.digests(turns).first().sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert turns.where(F.col("role") == "assistant").count() == 29_999
    empty, none = conversations.repair(rows.where("turn < 0"))
    assert empty.count() == none.count() == conversations.digests(none).count() == 0
