"""Listing-page conversion experiment, listing-view and decision-log reports.

Functions take ``(spark, base_dir)``; ``*_SQL`` constants state the same
reports in plain SQL over the raw tables for independent checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import audience
from growthlens.operators import conversion as cv
from growthlens.operators import listing_views as lv
from growthlens.operators.adjustment import adjusted_lift, customer_history
from growthlens.operators.survival import conversion_survival
from growthlens.plans import params as P
from growthlens.session import dataset_tag, run_dir, shared_dir
from growthlens.sinks import write_table
from growthlens.sources import Warehouse


def _views(wh: Warehouse) -> DataFrame:
    return cv.unified_listing_views(wh.page_views, wh.app_users, wh.web_accounts)


def _cohort(wh: Warehouse) -> DataFrame:
    return cv.experiment_cohort(wh.decisions, wh.seller_inputs, P.CONV_EXPERIMENT,
                                P.CONV_CONTROL_VARIATION, P.CONV_TREATMENT_VARIATION, P.CONV_START)


def _flags(wh: Warehouse) -> DataFrame:
    first = cv.first_view_after(_views(wh), P.CONV_START)
    lo, hi = P.CONV_WINDOW
    return cv.conversion_window_flags(_cohort(wh), wh.app_users, first, P.CONV_CHANNEL, P.CONV_START, lo, hi)


def experiment_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors assigned in the listing-page experiment who later submitted an address, with arm and customer."""
    return _cohort(Warehouse(spark, base_dir))


def unified_listing_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing views from the iOS, Android, legacy web and web feeds, resolved to customer ids."""
    return _views(Warehouse(spark, base_dir))


def first_view_after_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first listing view after the experiment started."""
    return cv.first_view_after(_views(Warehouse(spark, base_dir)), P.CONV_START)


def conversion_window_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows registered via the seller channel, with days to first view and a 0-14 day flag."""
    return _flags(Warehouse(spark, base_dir))


def conversion_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registration date and arm: customers and row-averaged conversion."""
    return cv.conversion_by_day(_flags(Warehouse(spark, base_dir)))


def conversion_experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-arm readout; the cohort rows are computed once, the per-day table and the
    result are written as tables."""
    shared_dir(spark)  # sets the checkpoint folder where the session has none
    flags = _flags(Warehouse(spark, base_dir)).checkpoint()
    write_table(cv.conversion_by_day(flags), run_dir(spark, "tables", dataset_tag(base_dir), "conversion_by_day"))
    return write_table(cv.conversion_by_arm(flags), run_dir(spark, "tables", dataset_tag(base_dir), "conversion_experiment_readout"))


def conversion_curve_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative conversion by day 0..14 after registration, per arm."""
    return cv.conversion_curve(_flags(Warehouse(spark, base_dir)))


def conversion_survival_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion by day since registration and arm, fair to customers registered shortly before the data end."""
    return conversion_survival(_flags(Warehouse(spark, base_dir)), P.CONV_END, P.CONV_WINDOW[1])


def conversion_lift_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment minus control conversion with a 95% normal interval."""
    return cv.conversion_lift_interval(_flags(Warehouse(spark, base_dir)))


def all_experiments_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion result of every experiment in the decision log, or of ALL_EXPERIMENTS_ONLY, per variation."""
    wh = Warehouse(spark, base_dir)
    return cv.all_experiments_readout(wh.decisions, wh.seller_inputs, wh.app_users, _views(wh), P.CONV_CHANNEL,
                                      *P.CONV_WINDOW, *(P.ALL_EXPERIMENTS_ONLY or (None, None)))


def listing_viewer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registration week: the share of customers who view listings in each following week."""
    wh = Warehouse(spark, base_dir)
    return lv.viewer_retention(wh.app_users, _views(wh))


def listing_audience_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate listing viewers per month and feed, and how many were kept, gained and lost, from stored daily summaries."""
    days = audience.store_days(_views(Warehouse(spark, base_dir)), run_dir(spark, "tables", dataset_tag(base_dir), "listing_audience_days"))
    return audience.monthly_changes(days)


def conversion_lift_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion lift corrected for customers' listing views and address inputs before the experiment."""
    wh = Warehouse(spark, base_dir)
    rows = customer_history(_flags(wh), _views(wh), wh.seller_inputs, P.CONV_START)
    return adjusted_lift(rows, ["views_before", "inputs_before"])


def decision_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment: visitors assigned to more than one variation."""
    return cv.decision_conflicts(Warehouse(spark, base_dir).decisions)


def experiment_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment table, written to the shared folder and returned."""
    out = cv.experiment_assignments(Warehouse(spark, base_dir).decisions)
    return write_table(out, run_dir(spark, "tables", dataset_tag(base_dir), "experiment_assignments"))


def registration_channel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily buyer-app registrations per cleaned acquisition channel."""
    return cv.registration_channel_daily(Warehouse(spark, base_dir).app_users)


def listing_view_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Browsing sessions per customer, split at gaps of more than 30 minutes."""
    return lv.listing_view_sessions(_views(Warehouse(spark, base_dir)))


def trailing_28_day_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers viewing listings in the trailing 28 days, for every calendar date."""
    return lv.trailing_viewers(spark, _views(Warehouse(spark, base_dir)), P.VIEWERS_FIRST, P.VIEWERS_LAST, 28)


def weekly_new_vs_returning_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: first-time versus returning listing viewers."""
    return lv.weekly_new_vs_returning(_views(Warehouse(spark, base_dir)))


def approx_daily_listing_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct listing viewers per day."""
    return lv.approx_daily_viewers(_views(Warehouse(spark, base_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_COHORT = f"""cohort AS (
  SELECT DISTINCT d.visitor_id,
         CASE WHEN d.variation_id = '{P.CONV_TREATMENT_VARIATION}' THEN 'treatment'
              WHEN d.variation_id = '{P.CONV_CONTROL_VARIATION}' THEN 'control' ELSE 'error' END AS arm,
         si.customer_id, CAST(si.created_at AS DATE) AS input_date
  FROM decisions d JOIN seller_inputs si ON si.visitor_id = d.visitor_id
  WHERE d.experiment_id = '{P.CONV_EXPERIMENT}' AND si.created_at > TIMESTAMP '{P.CONV_START}'
)"""

VIEWS_PART = """pv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_
                 FROM page_views) WHERE rn_ = 1
), views AS (
  SELECT CAST(u.customer_id AS VARCHAR) AS customer_id, p.viewed_at, p.feed
  FROM pv p JOIN app_users u ON u.app_user_id = TRY_CAST(p.user_ref AS BIGINT)
  WHERE p.feed IN ('ios', 'android')
  UNION ALL
  SELECT CAST(u.customer_id AS VARCHAR), p.viewed_at, p.feed
  FROM pv p JOIN web_accounts w ON w.web_user_id = TRY_CAST(p.user_ref AS BIGINT)
  JOIN app_users u ON u.app_user_id = w.app_user_id
  WHERE p.feed = 'web_legacy' AND p.page_name = 'Property Detail'
  UNION ALL
  SELECT substr(p.user_ref, 10), p.viewed_at, p.feed
  FROM pv p WHERE p.feed = 'web' AND p.page_name = 'Property Detail' AND p.user_ref ILIKE '%customer%'
)"""

_FIRST = f"""first_view AS (
  SELECT customer_id, min(viewed_at) AS first_view_at FROM views
  WHERE viewed_at > TIMESTAMP '{P.CONV_START}' GROUP BY customer_id
)"""

_FLAGS = f"""flags AS (
  SELECT c.customer_id, c.arm, CAST(u.created_at AS DATE) AS registered_date, c.input_date, f.first_view_at,
         CAST(date_diff('day', CAST(u.created_at AS DATE), CAST(f.first_view_at AS DATE)) AS INTEGER) AS gap_days,
         CASE WHEN date_diff('day', CAST(u.created_at AS DATE), CAST(f.first_view_at AS DATE))
                   BETWEEN {P.CONV_WINDOW[0]} AND {P.CONV_WINDOW[1]} THEN 1 ELSE 0 END AS converted
  FROM cohort c JOIN app_users u ON u.customer_id = c.customer_id
  LEFT JOIN first_view f ON f.customer_id = CAST(c.customer_id AS VARCHAR)
  WHERE u.channel = '{P.CONV_CHANNEL}' AND u.created_at > TIMESTAMP '{P.CONV_START}'
    AND CAST(u.created_at AS DATE) > DATE '{P.CONV_START[:10]}'
)"""

EXPERIMENT_COHORT_SQL = f"WITH {_COHORT} SELECT * FROM cohort"
UNIFIED_LISTING_VIEWS_SQL = f"WITH {VIEWS_PART} SELECT * FROM views"
FIRST_VIEW_AFTER_START_SQL = f"WITH {VIEWS_PART}, {_FIRST} SELECT * FROM first_view"
CONVERSION_WINDOW_FLAGS_SQL = f"WITH {_COHORT}, {VIEWS_PART}, {_FIRST}, {_FLAGS} SELECT * FROM flags"

CONVERSION_BY_DAY_SQL = f"""WITH {_COHORT}, {VIEWS_PART}, {_FIRST}, {_FLAGS}
SELECT registered_date, arm, count(DISTINCT customer_id) AS customers,
       CAST((2 * sum(converted) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS conversion_rate
FROM flags GROUP BY registered_date, arm"""

CONVERSION_EXPERIMENT_READOUT_SQL = f"""WITH {_COHORT}, {VIEWS_PART}, {_FIRST}, {_FLAGS}
SELECT arm, count(DISTINCT customer_id) AS customers, CAST(sum(converted) AS BIGINT) AS converted,
       CAST((2 * sum(converted) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS conversion_rate
FROM flags GROUP BY arm"""

CONVERSION_CURVE_BY_ARM_SQL = f"""WITH {_COHORT}, {VIEWS_PART}, {_FIRST}, {_FLAGS}, k AS (SELECT range AS day_k FROM range(15))
SELECT f.arm, CAST(k.day_k AS INTEGER) AS day_k, count(*) AS rows,
       count(*) FILTER (WHERE f.gap_days BETWEEN 0 AND k.day_k) AS converted_rows,
       (count(*) FILTER (WHERE f.gap_days BETWEEN 0 AND k.day_k)) / count(*) AS cumulative_rate
FROM flags f CROSS JOIN k GROUP BY f.arm, k.day_k"""

CONVERSION_LIFT_INTERVAL_SQL = f"""WITH {_COHORT}, {VIEWS_PART}, {_FIRST}, {_FLAGS}, a AS (
  SELECT count(*) FILTER (WHERE arm = 'control') AS control_rows,
         avg(converted) FILTER (WHERE arm = 'control') AS control_rate,
         count(*) FILTER (WHERE arm = 'treatment') AS treatment_rows,
         avg(converted) FILTER (WHERE arm = 'treatment') AS treatment_rate
  FROM flags
)
SELECT control_rows, control_rate, treatment_rows, treatment_rate, treatment_rate - control_rate AS lift,
       treatment_rate - control_rate - 1.959964 * sqrt(control_rate * (1 - control_rate) / control_rows
                                                        + treatment_rate * (1 - treatment_rate) / treatment_rows) AS ci_low,
       treatment_rate - control_rate + 1.959964 * sqrt(control_rate * (1 - control_rate) / control_rows
                                                        + treatment_rate * (1 - treatment_rate) / treatment_rows) AS ci_high
FROM a"""

ALL_EXPERIMENTS_READOUT_SQL = f"""WITH {VIEWS_PART}, starts AS (
  SELECT experiment_id, CAST(min(decided_at) AS DATE) AS start_date FROM decisions GROUP BY 1
), cohort AS (
  SELECT DISTINCT experiment_id, variation_id, start_date, d.visitor_id, si.customer_id,
         CAST(si.created_at AS DATE) AS input_date
  FROM decisions d JOIN starts USING (experiment_id) JOIN seller_inputs si ON si.visitor_id = d.visitor_id
  WHERE si.created_at > start_date
), flags AS (
  SELECT c.*, CAST(u.created_at AS DATE) AS registered_date,
         (SELECT min(viewed_at) FROM views v WHERE v.customer_id = CAST(c.customer_id AS VARCHAR)
                                               AND v.viewed_at > c.start_date) AS first_view_at
  FROM cohort c JOIN app_users u ON u.customer_id = c.customer_id
  WHERE u.channel = '{P.CONV_CHANNEL}' AND CAST(u.created_at AS DATE) > start_date
), counts AS (
  SELECT experiment_id, variation_id, start_date, count(DISTINCT customer_id) AS customers, count(*) AS n,
         count(*) FILTER (WHERE date_diff('day', registered_date, CAST(first_view_at AS DATE))
                                BETWEEN {P.CONV_WINDOW[0]} AND {P.CONV_WINDOW[1]}) AS converted
  FROM flags GROUP BY ALL
)
SELECT experiment_id, variation_id, start_date, customers, converted,
       CAST((2 * converted * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS conversion_rate
FROM counts"""

LISTING_VIEWER_RETENTION_SQL = f"""WITH {VIEWS_PART}, c AS (
  SELECT customer_id, CAST(min(created_at) AS DATE) AS registered_date,
         CAST(date_trunc('week', min(created_at)) AS DATE) AS cohort_week
  FROM app_users WHERE customer_id IS NOT NULL GROUP BY 1
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1), seen AS (
  SELECT cohort_week, CAST(date_diff('day', registered_date, CAST(viewed_at AS DATE)) // 7 AS INTEGER) AS week_number,
         count(DISTINCT c.customer_id) AS viewers
  FROM c JOIN views v ON v.customer_id = CAST(c.customer_id AS VARCHAR)
  WHERE CAST(viewed_at AS DATE) >= registered_date GROUP BY 1, 2
)
SELECT cohort_week, week_number, cohort_size, viewers,
       CAST((2 * viewers * 10000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10000 AS retention
FROM seen JOIN sizes USING (cohort_week)"""

DECISION_CONFLICTS_SQL = """WITH v AS (
  SELECT experiment_id, visitor_id, count(DISTINCT variation_id) AS n FROM decisions GROUP BY 1, 2
)
SELECT experiment_id, count(*) AS visitors, count(*) FILTER (WHERE n >= 2) AS conflicted_visitors,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS conflict_share
FROM v GROUP BY experiment_id"""

EXPERIMENT_ASSIGNMENTS_SQL = """SELECT experiment_id, visitor_id,
       arg_min(variation_id, (decided_at, variation_id)) AS first_variation_id,
       min(decided_at) AS first_decided_at, count(DISTINCT variation_id) AS variations,
       count(DISTINCT (variation_id, decided_at)) AS decisions
FROM decisions GROUP BY experiment_id, visitor_id"""

REGISTRATION_CHANNEL_DAILY_SQL = """SELECT CAST(created_at AS DATE) AS registered_date,
       nullif(lower(trim(channel)), '') AS channel, count(*) AS registrations, count(DISTINCT customer_id) AS customers
FROM app_users GROUP BY 1, 2"""

LISTING_VIEW_SESSIONS_SQL = f"""WITH {VIEWS_PART}, o AS (
  SELECT customer_id, viewed_at,
         lag(viewed_at) OVER (PARTITION BY customer_id ORDER BY viewed_at) AS prev
  FROM views WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS views,
       count(*) FILTER (WHERE prev IS NULL OR viewed_at - prev > INTERVAL 30 MINUTE) AS sessions,
       min(viewed_at) AS first_view_at, max(viewed_at) AS last_view_at
FROM o GROUP BY customer_id"""

TRAILING_28_DAY_VIEWERS_SQL = f"""WITH {VIEWS_PART},
cal AS (SELECT CAST(d AS DATE) AS report_date
        FROM generate_series(DATE '{P.VIEWERS_FIRST}', DATE '{P.VIEWERS_LAST}', INTERVAL 1 DAY) t(d))
SELECT c.report_date, count(DISTINCT v.customer_id) AS viewers
FROM cal c LEFT JOIN views v ON CAST(v.viewed_at AS DATE) BETWEEN c.report_date - 27 AND c.report_date
GROUP BY c.report_date"""

WEEKLY_NEW_VS_RETURNING_VIEWERS_SQL = f"""WITH {VIEWS_PART}, v AS (SELECT * FROM views WHERE customer_id IS NOT NULL),
fw AS (SELECT customer_id, CAST(date_trunc('week', min(viewed_at)) AS DATE) AS first_week FROM v GROUP BY 1),
w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', viewed_at) AS DATE) AS week_start FROM v)
SELECT w.week_start, count(*) FILTER (WHERE w.week_start = fw.first_week) AS new_viewers,
       count(*) FILTER (WHERE w.week_start <> fw.first_week) AS returning_viewers, count(*) AS total
FROM w JOIN fw USING (customer_id) GROUP BY w.week_start"""
