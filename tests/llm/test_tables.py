"""Source mixing, the page archive and vector searches, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.llm import cross_polytope, mixing, top_k, warc


def test_every_stretch_of_the_schedule_holds_all_sources(spark):
    targets = spark.createDataFrame([(1, 6000.0), (2, 2500.0), (3, 0.0), (4, 1400.0), (5, 100.0)], "source_no int, wanted double")
    slots = mixing.schedule(targets).orderBy("position").collect()
    assert [s.position for s in slots] == list(range(10_000))
    for begin in range(0, 10_000, 500):
        stretch = [s.source_no for s in slots[begin:begin + 1000]]
        for source, wanted in targets.collect():
            assert abs(stretch.count(source) - wanted / 10_000 * len(stretch)) <= 8
    for source in (1, 2, 4, 5):
        own = [s.nth for s in slots if s.source_no == source]
        assert own == list(range(len(own)))


def test_drawn_rows_keep_all_columns_and_the_order_of_the_mix(spark):
    """Extra columns have names that the operator uses itself."""
    rows = [(i, "w " * (1 + i % 7), "hot" if i % 10 < 7 else "b" if i % 10 < 9 else None, "kept", i, 1) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, turns string, col long, position int").repartition(6)
    drawn = mixing.drawn(docs)
    got = [tuple(r) for r in drawn.collect()]
    copies = {m.doc_id: m.copies for m in mixing.mix(docs).collect()}
    assert drawn.columns == docs.columns and set(got) <= set(rows)
    assert Counter(g[0] for g in got) == {i: n for i, n in copies.items() if n}
    shares = [Counter({s: sum(len(g[1]) for g in part if g[2] == s) / sum(len(g[1]) for g in part) for s in ("hot", "b", None)})
              for part in (got[i * len(got) // 5:(i + 1) * len(got) // 5] for i in range(5))]
    for source in ("hot", "b", None):
        assert max(p[source] for p in shares) - min(p[source] for p in shares) < 0.04
    assert sorted(map(str, mixing.drawn(docs.repartition(3)).collect())) == sorted(map(str, drawn.collect()))


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share the whole size by weight; again and again hand on what goes beyond a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    r = random.Random(4)
    rows = [(i, "w " * r.randrange(1, 300), r.choice(["hot"] * 6 + ["a", "b", "Z", None]), 1) for i in range(1500)]
    rows += [(2000 + i, "v " * 9, "tiny", 1) for i in range(3)] + [(3000, None, "a", 1), (3001, " ", None, 1), (1, "w " * 50, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, got))
    sizes: dict = {}
    for row in got:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    assert sizes["tiny"] == 27 and all(0 <= row.taken <= 3 * row.size for row in got)
    for source, target in plain_targets(sizes).items():
        own = [row for row in got if row.source == source]
        assert {row.source_size for row in own} == {sizes[source]}
        assert own[0].target == pytest.approx(target)
        assert sum(row.taken for row in own) == pytest.approx(target, rel=0.02, abs=5)
    drawn = mixing.drawn(docs)
    assert drawn.columns == docs.columns and drawn.where("text is null").count() == 0
    assert mixing.mix(docs.where("doc_id < 0")).count() == 0


def test_small_sources_keep_their_share_beside_a_very_large_one(spark):
    """Repeated words stand for long documents."""
    sizes = {"a": 40, "b": 700, "c": 5000, "huge": 40_000_000, "z": 90}
    rows = [(f"{s}{i}", n // 10, s) for s, n in sizes.items() for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id string, words int, source string").repartition(8)
    docs = docs.select("doc_id", F.expr("repeat('w ', words)").alias("text"), "source")
    targets = plain_targets(sizes)
    for row in mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.min("copies").alias("copies")).collect():
        assert row.taken == pytest.approx(targets[row.source], rel=0.01, abs=3)
        assert row.source == "huge" or row.copies >= 2


def test_archive_gives_back_every_page(spark, tmp_path):
    pages = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "u", ""), (4, "u", "long" * 9999),
             (None, "u", "<p>é</p>"), (7, "u", "only"), (7, "u", "only")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    rows = warc.archived_pages(frame).collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert sorted(str(r.page_id) for r in rows) == sorted(str(p[0]) for p in pages)
    for r in rows:
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[r.page_id]).digest()).decode()
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in rows}
    assert kinds == {(1, "response", None), (3, "revisit", 1), (None, "revisit", 1), (2, "response", None), (5, "revisit", 2),
                     (4, "response", None), (7, "response", None)}
    path = str(tmp_path / "archive")
    warc.write_archive(frame, path, smallest_revisit=5)
    record = warc.read_archive(spark, path).where("page_id = 5").select(warc.record_bytes(F.col("header"), F.col("payload"))).first()[0]
    assert parsed_record(record)[0]["WARC-Type"] == "response" and record.endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")
    assert spark.read.parquet(path + "/payloads").count() == 4


def parsed_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The fields and the block of one record; fails on anything that the format forbids."""
    head, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = head.split(b"\r\n")
    fields = dict(line.decode().split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert version == b"WARC/1.1" and len(fields) == len(lines) and b"\n" not in b"".join(lines) and rest[length:] == b"\r\n\r\n"
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI"} <= set(fields)
    assert fields["WARC-Record-ID"].startswith("<urn:") and ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    return fields, rest[:length]


def test_every_record_can_be_parsed(spark, tmp_path):
    """Made-up urls that try to add a header line."""
    urls = [f"http://a/{end}WARC-Refers-To: <urn:page:77>" for end in ("\x85", "\u2028", "\u2029", "\n", "\r\n", "\x0b")] + [None, ""]
    pages = [(i, url, f"page {i % 6}") for i, url in enumerate(urls)] + [(None, None, "x\r\n\r\ny"), (None, "u", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(frame).collect()}
    assert all(found[i] == (("revisit", i - 6) if i > 5 else ("response", None)) for i in range(len(urls)))
    path = str(tmp_path / "archive")
    warc.write_archive(frame, path, date="2025-01-02T03:04:05Z")
    records = [parsed_record(r[0]) for r in warc.read_archive(spark, path).select(warc.record_bytes(F.col("header"), F.col("payload"))).collect()]
    assert sorted(block for _, block in records) == sorted((html or "").encode() for *_, html in pages)
    assert {fields["WARC-Date"] for fields, _ in records} == {"2025-01-02T03:04:05Z"}
    assert warc.archived_pages(frame.where("page_id > 99")).count() == 0


def vectors(spark, n=400, dimensions=20, seed=1):
    r = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(r.normal(size=(n, dimensions)) / 4)]
    rows[7] = (7, rows[5][1])  # a tie
    bad = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * dimensions), (1150, [float("inf")] * dimensions), (1200, []), (None, rows[0][1])]
    return rows, spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")


def test_grid_copies_few_blocks():
    """A fiftieth of 100 GB as queries: all copies together are less than twenty tables, not forty."""
    rows, columns = top_k.grid(2 << 30, 100 << 30, 2000)
    assert rows * columns >= 2000 and 2 * columns + 100 * rows < 20 * 100
    assert top_k.grid(0, 0, 8) == (1, 8)


@pytest.mark.parametrize("block", [top_k.CANDIDATES_IN_A_BLOCK, 7])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    """Blocks of seven fill a grid of several rows and columns, where scores go from block to block."""
    monkeypatch.setattr(top_k, "CANDIDATES_IN_A_BLOCK", block)
    if block == 7:
        monkeypatch.setattr(top_k, "QUERIES_IN_A_BLOCK", 2)
        monkeypatch.setattr(top_k, "CELL_BYTES", 4000)
    rows, frame = vectors(spark)
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    want = set()
    for q in range(0, len(rows), 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(len(rows)) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_k(frame, F.col("vec_id") % 50 == 0).collect()} == want
    huge = spark.createDataFrame([(0, [1e200]), (1, [1e200]), (2, [-3.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in top_k.top_k(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]
    assert top_k.top_k(frame.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_nearest_vectors_are_found(spark):
    rows, frame = vectors(spark, n=2000)
    points = np.array([v for _, v in rows])
    found = cross_polytope.nearest(frame.unionByName(spark.createDataFrame([(3000, [0.0] * 20)], frame.schema)), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for r in found:
        away = np.sqrt(((points - points[r.query_id]) ** 2).sum(axis=1))
        assert r.score == pytest.approx(away[r.vec_id], rel=1e-12)
        hits += r.vec_id in [i for i in np.argsort(away, kind="stable") if i != r.query_id][:10]
    assert len(found) == 200 and hits >= 180
    few = cross_polytope.nearest(frame.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id in (1, 2, 3)) for r in few) == [(1, True), (2, True), (3, True)]
    assert cross_polytope.nearest(frame.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0
