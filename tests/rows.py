"""Helpers to build small DataFrames with the warehouse schemas."""

from __future__ import annotations

import datetime as dt

SCHEMAS = {
    "seller_inputs": ("input_id string, visitor_id string, email string, address_token string, customer_id bigint, "
                      "market_code string, products array<string>, created_at timestamp_ntz, qualified_at timestamp_ntz"),
    "leads": "lead_id bigint, input_id string, flip_id bigint, lead_source string, created_at timestamp_ntz",
    "assessments": ("assessment_id bigint, flip_id bigint, scheduled_at timestamp_ntz, "
                    "assisted_completed_at timestamp_ntz, self_completed_at timestamp_ntz, status string"),
    "seller_offers": ("offer_id bigint, lead_id bigint, created_at timestamp_ntz, viewed_at timestamp_ntz, "
                      "auto_generated boolean, offer_amount double"),
    "email_events": ("event_id string, message_id string, email string, campaign_id bigint, event_name string, "
                     "created_at timestamp_ntz, received_at timestamp_ntz, link_url string"),
    "decisions": "visitor_id string, experiment_id string, variation_id string, decided_at timestamp_ntz",
    "app_users": "app_user_id bigint, customer_id bigint, channel string, created_at timestamp_ntz",
    "web_accounts": "web_user_id bigint, app_user_id bigint, created_at timestamp_ntz",
    "page_views": ("event_id string, feed string, user_ref string, page_name string, listing_id string, "
                   "viewed_at timestamp_ntz, received_at timestamp_ntz"),
    "address_typing": "event_id string, anonymous_id string, value string, page_url string, typed_at timestamp_ntz",
    "markets": "market_code string, market_name string, programme_active boolean, state_code string, launched_on date",
    "buyer_offers": ("offer_id string, snapshot_at timestamp_ntz, created_at timestamp_ntz, in_review_at timestamp_ntz, "
                     "canceled_at timestamp_ntz, cancel_reason string, cancel_description string, price double, "
                     "submitted_price double, property_id string, flip_token string, history_json string"),
    "report_periods": ("period_key string, report_date date, period_id string, begin_period timestamp_ntz, "
                       "end_period timestamp_ntz"),
}


def ts(text: str) -> dt.datetime:
    """``'2024-01-08 09:00'`` -> datetime."""
    return dt.datetime.fromisoformat(text)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s schema; missing fields are NULL."""
    schema = SCHEMAS[table]
    names = [part.strip().split(" ")[0] for part in _split(schema)]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def _split(schema: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out
