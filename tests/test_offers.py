"""Buyer-offer history: outer flattening, payload shapes and wall-clock timestamps."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from growthlens import loads
from growthlens.functions.json_history import wall_clock_timestamp
from tests.rows import frame, ts

FULL = ('[{"_id":"h1","created_at":"2024-01-14T16:01:19.657Z","buyer_agent_id":"ag1","canceled":false},'
        '{"_id":"h2","created_at":"2024-01-15T09:00:00-07:00","buyer_agent_id":"ag2","canceled":true}]')
CASES = {
    "full": FULL, "id_only": '[{"_id":"h1"}]', "upper_id": '[{"_ID":"h1"}]', "empty": "[]", "object": "{}",
    "scalar": "7", "json_null": "null", "sql_null": None, "bad": '[{"_id": "x", "created_at": ',
}


def _offers(spark):
    return frame(spark, "buyer_offers", [
        {"offer_id": k, "snapshot_at": ts("2024-02-01 00:00"), "created_at": ts("2024-01-01 00:00"),
         "price": 1.0, "property_id": "p", "flip_token": "f", "history_json": v} for k, v in CASES.items()])


def test_wall_clock_parsing(spark):
    texts = ["2024-01-14T16:01:19.657Z", "2024-01-14T16:01:19-07:00", "2024-01-14 16:01:19",
             "2024-01-14T16:01:19.1234567Z", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 14, 16, 1, 19, 657000), dt.datetime(2024, 1, 14, 16, 1, 19),
                   dt.datetime(2024, 1, 14, 16, 1, 19), dt.datetime(2024, 1, 14, 16, 1, 19, 123456), None, None]


def test_late_and_replayed_snapshots_give_the_same_versions(spark):
    """Prices by day are 1, 1, 2, 1 and 1, and one offer has a single snapshot; any order of loading gives that history."""
    days = [(1, 1.0), (2, 1.0), (3, 2.0), (4, 1.0), (5, 1.0)]
    rows = [{"offer_id": "o", "snapshot_at": ts(f"2024-02-0{d} 00:00"), "price": p} for d, p in days]
    rows.append({"offer_id": "other", "snapshot_at": ts("2024-02-02 00:00")})
    want = [("o", 1, 1, 3, 1.0), ("o", 2, 3, 4, 2.0), ("o", 3, 4, None, 1.0), ("other", 1, 2, None, None)]
    for batches in ([[0, 1, 2, 3, 4, 5]], [[0, 4], [1, 3, 5], [2]], [[3, 5], [2, 3], [0, 4], [1, 0, 5]]):
        table = tempfile.mkdtemp(prefix="versions-") + "/t"
        for batch in batches:
            history = loads.offer_version_history(frame(spark, "buyer_offers", [rows[i] for i in batch]), table)
        assert want == sorted((r.offer_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.price)
                              for r in history.collect())
