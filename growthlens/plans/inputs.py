"""Address-input rollups, entry-page funnel and seller-funnel reports.

Functions take ``(spark, base_dir)``; ``*_SQL`` constants state the same
reports in plain SQL (DuckDB dialect) for independent checking.  The SQL
uses range joins against a calendar, the direct form of trailing windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.loads import valid_email_events
from growthlens.operators import funnel as fn
from growthlens.operators import rollups as ru
from growthlens.operators.attribution import page_credit
from growthlens.operators.conversion import unified_listing_views
from growthlens.operators.forecast import market_inputs_forecast as forecast_inputs
from growthlens.operators.journey import seller_journey
from growthlens.operators.periods import period_readout
from growthlens.plans import conversion, loads
from growthlens.plans import params as P
from growthlens.session import dataset_tag, run_dir
from growthlens.sinks import write_table
from growthlens.sources import Warehouse

_SHARE_TAGS = {tag: "all" for tag in P.ENTRY_ALL_TAGS}


def seller_journey_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address input with the times of its milestones, written as a table."""
    wh = Warehouse(spark, base_dir)
    views = unified_listing_views(wh.page_views, wh.app_users, wh.web_accounts)
    rows = seller_journey(wh.seller_inputs, wh.leads, wh.assessments, wh.seller_offers,
                          valid_email_events(wh.email_events), wh.app_users, views)
    return write_table(rows, run_dir(spark, "tables", dataset_tag(base_dir), "seller_journey_table"))


def inputs_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct address inputs per report date over D1, T7 and T28 windows, with a year overlay."""
    return ru.inputs_by_period(Warehouse(spark, base_dir).seller_inputs, P.ROLLUP_SINCE, ru.PERIODS)


def rollup_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period dimension (D1, T7, T28) for every date from the first to the last input."""
    facts = Warehouse(spark, base_dir).seller_inputs.select(F.to_date("created_at").alias("day"))
    return ru.rollup_periods(facts, "day", ru.PERIODS)


def period_table_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inputs, visitors and qualified inputs in every period of the reporting team's own period table."""
    wh = Warehouse(spark, base_dir)
    return period_readout(wh.seller_inputs, wh.report_periods)


def address_input_period_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot table, written to the shared folder and returned newest first."""
    pivot = ru.period_pivot(Warehouse(spark, base_dir).seller_inputs, P.ROLLUP_SINCE, P.PIVOT_AS_OF)
    written = write_table(pivot, run_dir(spark, "tables", dataset_tag(base_dir), "address_input_period_pivot"))
    return written.orderBy(F.col("report_date").desc())


def inputs_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-7-day daily inputs against the same calendar day a year earlier."""
    return ru.inputs_year_over_year(spark, Warehouse(spark, base_dir).seller_inputs, P.YOY_FIRST, P.YOY_LAST)


def _attributed(wh: Warehouse, tags=None) -> DataFrame:
    return fn.attributed_pages(wh.seller_inputs, wh.markets, wh.address_typing, P.ENTRY_SINCE,
                               tags or P.ENTRY_TAG_PAGES)


def _daily_starts(wh: Warehouse) -> DataFrame:
    return fn.daily_starts_by_page(_attributed(wh), {"buy_and_sell_starts": "buy_and_sell",
                                                     "homepage_starts": "homepage"})


def entry_page_path_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit for onboarding starts, shared among all entry pages on visitors' paths."""
    wh = Warehouse(spark, base_dir)
    return page_credit(wh.address_typing, wh.seller_inputs, wh.markets, P.ENTRY_ALL_TAGS, P.ENTRY_SINCE)


def entry_page_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme-market inputs attributed to the homepage or buy-and-sell page by address-box events."""
    wh = Warehouse(spark, base_dir)
    return fn.entry_page_attribution(wh.seller_inputs, wh.markets, wh.address_typing, P.ENTRY_SINCE,
                                     P.ENTRY_TAG_PAGES)


def daily_starts_by_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct onboarding starts per entry page and their sum."""
    return _daily_starts(Warehouse(spark, base_dir))


def _trailing_starts(spark: SparkSession, base_dir: str, days: int, name: str) -> DataFrame:
    daily = _daily_starts(Warehouse(spark, base_dir))
    out = ru.trailing_daily_average(daily, "created_date", {"buy_and_sell_avg": "buy_and_sell_starts",
                                                            "homepage_avg": "homepage_starts",
                                                            "total_avg": "total_starts"}, P.ENTRY_AS_OF, days)
    written = write_table(out, run_dir(spark, "tables", dataset_tag(base_dir), name))
    return written.orderBy(F.col("report_date").desc())


def entry_page_trailing_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 7-day averages, written to the shared folder and returned newest first."""
    return _trailing_starts(spark, base_dir, 7, "entry_page_trailing_starts")


def entry_page_trailing_28(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 28-day averages of the same daily starts."""
    return _trailing_starts(spark, base_dir, 28, "entry_page_trailing_28")


def entry_page_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of entry-page starts that came through the homepage."""
    wh = Warehouse(spark, base_dir)
    attributed = _attributed(wh, _SHARE_TAGS).unionByName(_attributed(wh, {"home_hero_form": "homepage"}))
    return fn.entry_page_share(attributed, "homepage", "all")


def market_daily_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily inputs, qualifications and visitors per market code, with the programme flag."""
    wh = Warehouse(spark, base_dir)
    return fn.market_daily_inputs(wh.seller_inputs, wh.markets)


def market_inputs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected address inputs per market on each day of the next four weeks."""
    wh = Warehouse(spark, base_dir)
    return forecast_inputs(wh.seller_inputs, wh.markets, P.FORECAST_CUTOFF)


def seller_funnel_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly seller funnel: inputs, qualified, with a lead, assessed, with a viewed offer."""
    wh = Warehouse(spark, base_dir)
    return fn.seller_funnel_weekly(wh.seller_inputs, wh.leads, wh.assessments, wh.seller_offers)


def address_resubmissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses entered more than once: submissions, visitors, qualified, first and last time."""
    return fn.address_resubmissions(Warehouse(spark, base_dir).seller_inputs)


def lead_offer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead: offers, views, first offer and view times, auto-generated offers."""
    wh = Warehouse(spark, base_dir)
    return fn.lead_offer_summary(wh.leads, wh.seller_offers)


def assessment_held_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly completed home assessments, assisted versus self-serve."""
    return fn.assessment_held_weekly(Warehouse(spark, base_dir).assessments)


def lead_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well qualified inputs join to leads: joined rows, matched rows, ratio."""
    wh = Warehouse(spark, base_dir)
    return fn.lead_join_coverage(wh.seller_inputs, wh.leads)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_PERIODS = """periods AS (SELECT * FROM (VALUES ('D1', 1), ('T7', 7), ('T28', 28)) t(period_id, n))"""


def _calendar(first: str, last: str) -> str:
    return (f"cal AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series("
            f"{first}, {last}, INTERVAL 1 DAY) t(d))")


ROLLUP_PERIODS_SQL = f"""WITH {_PERIODS},
{_calendar("(SELECT CAST(min(created_at) AS DATE) FROM seller_inputs)", "(SELECT CAST(max(created_at) AS DATE) FROM seller_inputs)")}
SELECT c.report_date AS date, p.period_id, CAST(c.report_date - (p.n - 1) AS DATE) AS begin_period,
       CAST(c.report_date + 1 AS DATE) AS end_period
FROM cal c CROSS JOIN periods p"""

INPUTS_BY_PERIOD_SQL = f"""WITH {_PERIODS},
{_calendar("DATE '" + P.ROLLUP_SINCE + "'", "(SELECT CAST(max(created_at) AS DATE) + 27 FROM seller_inputs)")}
SELECT c.report_date, p.period_id, CAST(year(c.report_date) AS INTEGER) AS year,
       make_date(2000, month(c.report_date), day(c.report_date)) AS month_day,
       count(DISTINCT s.input_id) AS inputs, count(DISTINCT s.input_id) / p.n AS inputs_per_day
FROM cal c CROSS JOIN periods p
JOIN seller_inputs s ON s.created_at >= c.report_date - (p.n - 1) AND s.created_at < c.report_date + 1
GROUP BY c.report_date, p.period_id, p.n"""

ADDRESS_INPUT_PERIOD_PIVOT_SQL = f"""WITH
{_calendar("DATE '" + P.ROLLUP_SINCE + "'", "DATE '" + P.PIVOT_AS_OF + "' - 7")},
t AS (
  SELECT c.report_date,
         count(DISTINCT s.input_id) AS t7,
         count(DISTINCT s.input_id) FILTER (WHERE CAST(s.created_at AS DATE) = c.report_date) AS d1
  FROM cal c JOIN seller_inputs s ON s.created_at >= c.report_date - 6 AND s.created_at < c.report_date + 1
  GROUP BY c.report_date
)
SELECT CAST(year(report_date) AS INTEGER) AS year, report_date,
       make_date(2000, month(report_date), day(report_date)) AS month_day,
       CAST((2 * t7 + 7) // 14 AS BIGINT) AS inputs_t7, CAST(d1 AS BIGINT) AS inputs_d1
FROM t ORDER BY report_date DESC"""

INPUTS_YEAR_OVER_YEAR_SQL = f"""WITH
{_calendar("DATE '" + P.YOY_FIRST[:4] + "-01-01' - INTERVAL 1 YEAR", "DATE '" + P.YOY_LAST + "'")},
t AS (
  SELECT c.report_date, count(DISTINCT s.input_id) / 7 AS t7
  FROM cal c LEFT JOIN seller_inputs s ON s.created_at >= c.report_date - 6 AND s.created_at < c.report_date + 1
  GROUP BY c.report_date
)
SELECT cur.report_date, cur.t7 AS inputs_t7, prev.t7 AS prior_t7,
       cur.t7 / nullif(prev.t7, 0) - 1 AS yoy_change
FROM t cur
LEFT JOIN t prev ON NOT (month(cur.report_date) = 2 AND day(cur.report_date) = 29)
                AND prev.report_date = CAST(cur.report_date - INTERVAL 1 YEAR AS DATE)
WHERE cur.report_date BETWEEN DATE '{P.YOY_FIRST}' AND DATE '{P.YOY_LAST}'"""

_PROGRAMME = f"""prog AS (
  SELECT s.input_id, s.visitor_id, CAST(s.created_at AS DATE) AS created_date
  FROM seller_inputs s JOIN markets m ON m.market_code = s.market_code
  WHERE s.created_at >= TIMESTAMP '{P.ENTRY_SINCE}' AND m.programme_active IS NOT NULL
)"""

_TAGGED = """tagged AS (
  SELECT anonymous_id, CASE value WHEN 'buysell_hero_cta' THEN 'buy_and_sell' WHEN 'home_hero_form' THEN 'homepage' END AS page
  FROM address_typing WHERE value IN ('buysell_hero_cta', 'home_hero_form')
)"""

ENTRY_PAGE_ATTRIBUTION_SQL = f"""WITH {_PROGRAMME}, {_TAGGED}
SELECT p.input_id, p.created_date, t.page FROM prog p JOIN tagged t ON t.anonymous_id = p.visitor_id"""

_DAILY_STARTS = f"""{_PROGRAMME}, {_TAGGED}, daily AS (
  SELECT p.created_date,
         count(DISTINCT CASE WHEN t.page = 'buy_and_sell' THEN p.input_id END) AS buy_and_sell_starts,
         count(DISTINCT CASE WHEN t.page = 'homepage' THEN p.input_id END) AS homepage_starts
  FROM prog p JOIN tagged t ON t.anonymous_id = p.visitor_id GROUP BY p.created_date
)"""

DAILY_STARTS_BY_PAGE_SQL = f"""WITH {_DAILY_STARTS}
SELECT created_date, buy_and_sell_starts, homepage_starts, buy_and_sell_starts + homepage_starts AS total_starts
FROM daily"""

ENTRY_PAGE_TRAILING_STARTS_SQL = f"""WITH {_DAILY_STARTS},
{_calendar("(SELECT min(created_date) FROM daily)", "(SELECT max(created_date) + 6 FROM daily)")},
w AS (
  SELECT c.report_date, count(*) AS n, sum(d.buy_and_sell_starts) AS bs, sum(d.homepage_starts) AS hp,
         sum(d.buy_and_sell_starts + d.homepage_starts) AS tot
  FROM cal c JOIN daily d ON d.created_date BETWEEN c.report_date - 6 AND c.report_date
  WHERE c.report_date < DATE '{P.ENTRY_AS_OF}'
  GROUP BY c.report_date
)
SELECT report_date, CAST((2 * bs + n) // (2 * n) AS BIGINT) AS buy_and_sell_avg,
       CAST((2 * hp + n) // (2 * n) AS BIGINT) AS homepage_avg, CAST((2 * tot + n) // (2 * n) AS BIGINT) AS total_avg
FROM w ORDER BY report_date DESC"""

ENTRY_PAGE_TRAILING_28_SQL = (ENTRY_PAGE_TRAILING_STARTS_SQL.replace("max(created_date) + 6", "max(created_date) + 27")
                              .replace("c.report_date - 6", "c.report_date - 27"))

ENTRY_PAGE_SHARE_SQL = f"""WITH {_PROGRAMME}, t AS (
  SELECT anonymous_id, value FROM address_typing
  WHERE value IN ({", ".join("'" + t + "'" for t in P.ENTRY_ALL_TAGS)})
), d AS (
  SELECT p.created_date, count(DISTINCT p.input_id) AS all_starts,
         count(DISTINCT CASE WHEN t.value = 'home_hero_form' THEN p.input_id END) AS homepage_starts
  FROM prog p JOIN t ON t.anonymous_id = p.visitor_id GROUP BY p.created_date
)
SELECT created_date, all_starts, homepage_starts,
       CAST((2 * homepage_starts * 10000 + all_starts) // (2 * all_starts) AS DOUBLE) / 10000 AS homepage_share
FROM d"""

MARKET_DAILY_INPUTS_SQL = """SELECT CAST(s.created_at AS DATE) AS created_date, s.market_code, count(*) AS inputs,
       count(s.qualified_at) AS qualified, count(DISTINCT s.visitor_id) AS visitors,
       any_value(m.programme_active) AS programme_active
FROM seller_inputs s LEFT JOIN markets m ON m.market_code = s.market_code
GROUP BY 1, 2"""

SELLER_FUNNEL_WEEKLY_SQL = """WITH lead_in AS (SELECT DISTINCT input_id FROM leads),
assessed AS (
  SELECT DISTINCT l.input_id FROM leads l JOIN assessments a ON a.flip_id = l.flip_id
  WHERE a.assisted_completed_at IS NOT NULL OR a.self_completed_at IS NOT NULL
), viewed AS (
  SELECT DISTINCT l.input_id FROM leads l JOIN seller_offers o ON o.lead_id = l.lead_id WHERE o.viewed_at IS NOT NULL
)
SELECT CAST(date_trunc('week', s.created_at) AS DATE) AS week_start, count(DISTINCT s.input_id) AS inputs,
       count(DISTINCT CASE WHEN s.qualified_at IS NOT NULL THEN s.input_id END) AS qualified,
       count(DISTINCT CASE WHEN li.input_id IS NOT NULL THEN s.input_id END) AS with_lead,
       count(DISTINCT CASE WHEN a.input_id IS NOT NULL THEN s.input_id END) AS assessed,
       count(DISTINCT CASE WHEN v.input_id IS NOT NULL THEN s.input_id END) AS offer_viewed
FROM seller_inputs s LEFT JOIN lead_in li USING (input_id) LEFT JOIN assessed a USING (input_id)
LEFT JOIN viewed v USING (input_id)
GROUP BY 1"""

ADDRESS_RESUBMISSIONS_SQL = """SELECT address_token, count(*) AS submissions, count(DISTINCT visitor_id) AS visitors,
       count(qualified_at) AS qualified, min(created_at) AS first_at, max(created_at) AS last_at
FROM seller_inputs WHERE address_token IS NOT NULL GROUP BY address_token HAVING count(*) >= 2"""

LEAD_OFFER_SUMMARY_SQL = """SELECT l.lead_id, l.input_id, count(o.offer_id) AS offers, count(o.viewed_at) AS viewed,
       min(o.created_at) AS first_offer_at, min(o.viewed_at) AS first_view_at,
       count(*) FILTER (WHERE o.auto_generated) AS auto_offers
FROM leads l LEFT JOIN seller_offers o ON o.lead_id = l.lead_id GROUP BY l.lead_id, l.input_id"""

ASSESSMENT_HELD_WEEKLY_SQL = """SELECT CAST(date_trunc('week', least(assisted_completed_at, self_completed_at)) AS DATE) AS week_start,
       count(*) AS held, count(assisted_completed_at) AS assisted, count(self_completed_at) AS self_serve,
       count(DISTINCT flip_id) AS flips
FROM assessments WHERE coalesce(assisted_completed_at, self_completed_at) IS NOT NULL GROUP BY 1"""

LEAD_JOIN_COVERAGE_SQL = """SELECT count(*) AS input_keys, count(l.lead_id) AS matched,
       count(l.lead_id) / nullif(count(*), 0) AS match_ratio
FROM seller_inputs s LEFT JOIN leads l ON l.input_id = s.input_id WHERE s.qualified_at IS NOT NULL"""

SELLER_JOURNEY_TABLE_SQL = f"""WITH {conversion.VIEWS_PART}, ev AS ({loads.EMAIL_EVENTS_LOAD_SQL})
SELECT i.input_id, i.customer_id, i.market_code, i.created_at, i.qualified_at,
       (SELECT max(created_at) FROM ev WHERE event_name = 'emailSend' AND ev.email = i.email
                                         AND ev.created_at <= i.created_at),
       (SELECT min(created_at) FROM leads l WHERE l.input_id = i.input_id),
       (SELECT min(least(assisted_completed_at, self_completed_at)) FROM leads l JOIN assessments a USING (flip_id)
        WHERE l.input_id = i.input_id),
       (SELECT min(o.created_at) FROM leads l JOIN seller_offers o USING (lead_id) WHERE l.input_id = i.input_id),
       (SELECT min(o.viewed_at) FROM leads l JOIN seller_offers o USING (lead_id) WHERE l.input_id = i.input_id),
       (SELECT min(created_at) FROM app_users u WHERE u.customer_id = i.customer_id),
       (SELECT min(viewed_at) FROM views v WHERE v.customer_id = CAST(i.customer_id AS VARCHAR))
FROM seller_inputs i"""

PERIOD_TABLE_READOUT_SQL = """WITH daily AS (
  SELECT CAST(created_at AS DATE) AS day, count(DISTINCT input_id) AS n FROM seller_inputs GROUP BY 1
), averages AS (
  SELECT period_key, (2 * sum(n) + count(*)) // (2 * count(*)) AS daily_avg
  FROM report_periods JOIN daily ON day >= begin_period AND day < end_period GROUP BY 1
)
SELECT p.period_key, p.report_date, p.period_id, count(DISTINCT input_id) AS inputs, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT CASE WHEN qualified_at IS NOT NULL THEN input_id END) AS qualified, any_value(daily_avg) AS daily_avg
FROM report_periods p JOIN seller_inputs i ON i.created_at >= p.begin_period AND i.created_at < p.end_period
LEFT JOIN averages USING (period_key)
GROUP BY 1, 2, 3"""
