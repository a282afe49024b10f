"""Entry-page attribution and join coverage (hand-worked)."""

from __future__ import annotations

from growthlens.operators import funnel as fn
from tests.rows import frame, ts

TAGS = {"buysell_hero_cta": "buy_and_sell", "home_hero_form": "homepage"}


def _setup(spark, flag):
    inputs = frame(spark, "seller_inputs", [{"input_id": "i1", "visitor_id": "v1", "market_code": "abc",
                                             "created_at": ts("2024-07-02 10:00")}])
    markets = frame(spark, "markets", [{"market_code": "abc", "market_name": "A", "programme_active": flag,
                                        "state_code": "XX"}])
    typing = frame(spark, "address_typing", [
        {"event_id": "t1", "anonymous_id": "v1", "value": "home_hero_form", "typed_at": ts("2024-07-01 10:00")},
        {"event_id": "t2", "anonymous_id": "v1", "value": "home_hero_form", "typed_at": ts("2024-07-09 10:00")},
        {"event_id": "t3", "anonymous_id": "v1", "value": "buysell_hero_cta", "typed_at": ts("2024-07-02 09:00")},
        {"event_id": "t4", "anonymous_id": "v1", "value": "Home_Hero_Form", "typed_at": ts("2024-07-02 09:00")},
    ])
    return inputs, markets, typing


def test_false_programme_flag_still_counts(spark):
    inputs, markets, typing = _setup(spark, False)
    rows = fn.entry_page_attribution(inputs, markets, typing, "2024-07-01", TAGS).collect()
    assert sorted(r.page for r in rows) == ["buy_and_sell", "homepage", "homepage"]
    daily = fn.daily_starts_by_page(fn.attributed_pages(inputs, markets, typing, "2024-07-01", TAGS),
                                    {"buy_and_sell_starts": "buy_and_sell", "homepage_starts": "homepage"}).collect()
    assert [(r.buy_and_sell_starts, r.homepage_starts, r.total_starts) for r in daily] == [(1, 1, 2)]


def test_null_programme_flag_excludes(spark):
    inputs, markets, typing = _setup(spark, None)
    assert fn.entry_page_attribution(inputs, markets, typing, "2024-07-01", TAGS).count() == 0


def test_join_coverage_counts_fanout(spark):
    inputs = frame(spark, "seller_inputs", [
        {"input_id": f"i{k}", "qualified_at": ts("2024-01-01 00:00"), "created_at": ts("2024-01-01 00:00")}
        for k in range(3)] + [{"input_id": "iq", "created_at": ts("2024-01-01 00:00")}])
    leads = frame(spark, "leads", [{"lead_id": 1, "input_id": "i0"}, {"lead_id": 2, "input_id": "i0"},
                                   {"lead_id": 3, "input_id": "i1"}, {"lead_id": 4, "input_id": "iq"}])
    r = fn.lead_join_coverage(inputs, leads).collect()[0]
    assert (r.input_keys, r.matched, r.match_ratio) == (4, 3, 0.75)
