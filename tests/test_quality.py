"""Audits of repeated rows."""

from __future__ import annotations

from growthlens.operators.quality import duplicate_row_audit
from tests.rows import frame, ts


def test_null_empty_and_look_alike_texts_are_different_rows(spark):
    # Made-up events: only the last row repeats another one exactly; times differ by a microsecond.
    values = [(None, "a"), ("", "a"), ("null", "a"), ('a","a', None), ("a", 'a","'), (None, "a")]
    rows = [{"event_id": "e", "value": v, "page_url": u, "typed_at": ts("2024-01-01 10:00")} for v, u in values]
    rows.append({**rows[0], "typed_at": ts("2024-01-01 10:00:00.000001")})
    got = duplicate_row_audit({"address_typing": frame(spark, "address_typing", rows)}).first()
    assert (got["rows"], got["distinct_rows"], got["distinct_keys"], got["extra_rows"]) == (7, 6, 1, 6)
