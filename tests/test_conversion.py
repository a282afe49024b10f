"""Conversion experiment: window boundaries and row-averaged rates (hand-worked)."""

from __future__ import annotations

from growthlens.operators import conversion as cv
from tests.rows import frame, ts

START = "2024-01-03 00:00:00"


def test_conversion_window_boundaries(spark):
    # Made-up customers: u1 registers late in the evening and views after
    # midnight (1 day); u3 viewed the evening before registering (-1), which
    # blocks conversion although a later view follows; u7 registered on the
    # start day and drops.
    regs = {"u1": "2024-01-05 23:00", "u2": "2024-01-05 12:00", "u3": "2024-01-05 00:30", "u4": "2024-01-05 12:00",
            "u5": "2024-01-05 12:00", "u6": "2024-01-05 12:00", "u7": "2024-01-03 10:00"}
    views = {"u1": ["2024-01-06 01:00"], "u2": ["2024-01-05 08:00"], "u3": ["2024-01-04 23:00", "2024-01-06 12:00"],
             "u4": ["2024-01-19 23:59"], "u5": ["2024-01-20 00:00"], "u6": [], "u7": ["2024-01-04 12:00"]}
    ids = {u: i + 1 for i, u in enumerate(regs)}
    decisions = frame(spark, "decisions", [{"visitor_id": f"v{u}", "experiment_id": "x", "variation_id": "1",
                                            "decided_at": ts("2024-01-02 00:00")} for u in regs])
    inputs = []
    for u in regs:
        inputs.append({"input_id": f"in-{u}", "visitor_id": f"v{u}", "customer_id": ids[u],
                       "created_at": ts("2024-01-04 10:00")})
    inputs.append({"input_id": "in-u1b", "visitor_id": "vu1", "customer_id": ids["u1"],
                   "created_at": ts("2024-01-05 10:00")})
    inputs_df = frame(spark, "seller_inputs", inputs)
    app_users = frame(spark, "app_users", [{"app_user_id": ids[u], "customer_id": ids[u], "channel": "seller",
                                            "created_at": ts(regs[u])} for u in regs])
    pv = []
    for u, times in views.items():
        for k, t in enumerate(times):
            pv.append({"event_id": f"{u}-{k}", "feed": "ios", "user_ref": str(ids[u]), "viewed_at": ts(t),
                       "received_at": ts(t)})
    page_views = frame(spark, "page_views", pv)
    web = frame(spark, "web_accounts", [])
    cohort = cv.experiment_cohort(decisions, inputs_df, "x", "0", "1", START)
    first = cv.first_view_after(cv.unified_listing_views(page_views, app_users, web), START)
    flags = cv.conversion_window_flags(cohort, app_users, first, "seller", START)
    by_customer = {}
    for r in flags.collect():
        by_customer.setdefault(r.customer_id, []).append((r.gap_days, r.converted))
    assert by_customer == {
        ids["u1"]: [(1, 1), (1, 1)], ids["u2"]: [(0, 1)], ids["u3"]: [(-1, 0)], ids["u4"]: [(14, 1)],
        ids["u5"]: [(15, 0)], ids["u6"]: [(None, 0)],
    }
    arm = cv.conversion_by_arm(flags).collect()[0]
    assert (arm.arm, arm.customers, arm.converted, arm.conversion_rate) == ("treatment", 6, 4, 0.5714)
    day = cv.conversion_by_day(flags).collect()[0]
    assert (str(day.registered_date), day.customers, day.conversion_rate) == ("2024-01-05", 6, 0.571)
    curve = {r.day_k: r.converted_rows for r in cv.conversion_curve(flags).collect()}
    assert curve[0] == 1 and curve[1] == 3 and curve[13] == 3 and curve[14] == 4


def test_channels_lose_all_surrounding_white_space(spark):
    users = frame(spark, "app_users", [{"app_user_id": i, "customer_id": i, "channel": c, "created_at": ts("2024-01-02 10:00")}
                                       for i, c in enumerate(["seller", "\tSeller\n", " SELLER ", "\n"])])
    got = {(r.channel, r.registrations) for r in cv.registration_channel_daily(users).collect()}
    assert got == {("seller", 3), (None, 1)}
