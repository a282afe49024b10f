"""The bound corpus queries on dirty tables, and the pipeline from end to end, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from growthlens.llm import bpe, queries
from tests.conftest import data_root

ASSIGNED = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def sha(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    """The texts of the dirty table by doc_id."""
    return {r.doc_id: r.text for r in queries.table(spark, odd, "documents").select("doc_id", "text").collect()}


def test_encoded_documents(spark, odd, texts):
    library, want = Tokenizer.from_file(bpe.default_vocabulary()), set()
    for doc_id, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.add((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in queries.encoded_documents(spark, odd).collect()} == want


def test_toxic_documents(spark, odd, texts):
    rows = queries.toxic_documents(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_sharded_documents(spark, odd, texts):
    rows = queries.sharded_documents(spark, odd).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law) for r in rows} == {
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "key") for i, t in texts.items()}
    assert all(r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40 for r in rows)


def test_pipeline_from_end_to_end(spark, tmp_path):
    """Made-up documents: insults, copies, a made-up key, null, empty and very long texts."""
    r, rows, labels = random.Random(4), [], []
    for i in range(1500):
        words = [f"w{r.randrange(900)}" for _ in range(r.randrange(30, 80))]
        if i % 6 == 0:
            words[3::9] = ["Blorgh!"] * len(words[3::9])
        rows.append((i, " ".join(words), "en", f"s{i % 3}", 0))
        labels.append((i, 1, int(i % 6 == 0)))
    key = "".join(r.choice("ABCDEFGHabcdefgh12345678") for _ in range(20))
    rows[1] = (1, f"{rows[1][1]} password={key} end", "en", "s1", 0)
    rows += [(2000, None, None, None, None), (2001, "", "en", "s0", 0), (2002, " \n", "en", "s0", 2), (2003, rows[1][1], "en", "s1", 0),
             (2004, "long " * 200_000, "en", "s2", 0), (None, "no id", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, str(tmp_path))
        assert name == "encoding" or done.columns == docs.columns
        path = str(tmp_path / name.replace(" ", "_"))
        done.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    clean = {row[0] for row in rows if row[0] is None or row[0] >= 1500 or row[0] % 6}
    assert kept["toxicity"] == clean
    # The three texts without words are one group, and 2003 is a copy of 1.
    assert kept["near duplicates"] == clean - {2001, 2002, 2003} == kept["secrets"]
    assert kept["source mix"] <= kept["secrets"] - {2000} and len(kept["source mix"]) > 900
    texts = {row.doc_id: row.decoded for row in docs.collect()}
    assert set(texts) == kept["source mix"] and not any(key in t for t in texts.values()) and not any("blorgh" in t.lower() for t in texts.values())
