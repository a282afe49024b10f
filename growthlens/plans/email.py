"""Email experiment and email engagement reports over a warehouse folder.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the report DataFrame.  The ``*_SQL`` constants
state the same reports as plain SQL over the raw tables (views named after
the tables); the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import ts_lit
from growthlens.loads import valid_email_events
from growthlens.operators import email_engagement as eng
from growthlens.operators import email_experiment as ee
from growthlens.operators import sequential
from growthlens.operators.bootstrap import recipient_intervals
from growthlens.operators.journey import email_journeys
from growthlens.plans import params as P
from growthlens.session import dataset_tag, run_dir
from growthlens.sinks import write_table
from growthlens.sources import Warehouse


def _campaigns() -> tuple[int, ...]:
    return P.EMAIL_CONTROL_CAMPAIGNS + P.EMAIL_TEST_CAMPAIGNS


def _sends(wh: Warehouse, canonical: bool = True) -> DataFrame:
    """Experiment sends; ``canonical`` first keeps one copy per event id."""
    events = ee.canonical_events(wh.email_events) if canonical else wh.email_events
    return ee.experiment_sends(events, P.EMAIL_CONTROL_CAMPAIGNS, P.EMAIL_TEST_CAMPAIGNS, P.EMAIL_START,
                               P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL)


def _flags(wh: Warehouse) -> DataFrame:
    return ee.qualified_input_flags(wh.seller_inputs, wh.leads, wh.assessments, P.EMAIL_PRODUCT)


def _send_click_events(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The experiment's sends, and the events that they and the click counts come from."""
    # The send rows (used on both sides of a join) and the click counts all
    # start from the earliest copy of each event.  Writing that table once,
    # cut to clicks and the experiment's sends after the copy is chosen,
    # shuffles the event export once instead of once per branch.
    in_experiment = F.col("campaign_id").isin(list(_campaigns())) & (F.col("created_at") >= ts_lit(P.EMAIL_START))
    events = (ee.canonical_events(wh.email_events)
              .where((F.col("event_name") == ee.CLICK) | ((F.col("event_name") == ee.SEND) & in_experiment)))
    events = write_table(events, run_dir(wh.spark, "tables", dataset_tag(wh.base_dir),
                                            "experiment_send_click_events"))
    return ee.experiment_sends(events, P.EMAIL_CONTROL_CAMPAIGNS, P.EMAIL_TEST_CAMPAIGNS, P.EMAIL_START,
                               P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL), events


def _flagged_sends(wh: Warehouse) -> DataFrame:
    sends, events = _send_click_events(wh)
    return ee.flagged_sends(_flags(wh), sends, events, wh.leads, wh.seller_offers)


def _daily(wh: Warehouse) -> DataFrame:
    return ee.email_experiment_daily(_flagged_sends(wh))


def qualified_input_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct-sale inputs with an email, flagged 1 when any linked assessment was completed."""
    return _flags(Warehouse(spark, base_dir))


def email_experiment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experiment emails per send date and arm: sends, clicks, click rate, offer viewers, held, recipients."""
    return _daily(Warehouse(spark, base_dir))


def email_experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-arm readout; the daily table and the result are written as tables."""
    daily = write_table(_daily(Warehouse(spark, base_dir)),
                        run_dir(spark, "tables", dataset_tag(base_dir), "email_experiment_daily"))
    return write_table(ee.email_experiment_readout(daily),
                       run_dir(spark, "tables", dataset_tag(base_dir), "email_experiment_readout"))


def experiment_daily_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily click rate per arm with a 95% normal interval, the input for readout intervals."""
    wh = Warehouse(spark, base_dir)
    return ee.daily_click_intervals(ee.daily_clicks(_flags(wh), *_send_click_events(wh)))


def email_experiment_intervals_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessments held per recipient-day and arm with a 95% interval, to go with the click-rate intervals."""
    return ee.held_intervals_by_arm(_flagged_sends(Warehouse(spark, base_dir)))


def email_recipient_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click and assessment rates per arm and their lift, with intervals that allow for repeated recipients."""
    return recipient_intervals(_flagged_sends(Warehouse(spark, base_dir)), P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL)


def email_experiment_daily_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click difference so far on every day of the experiment, with a p-value that allows for looking daily."""
    events = valid_email_events(Warehouse(spark, base_dir).email_events, "campaign_id")
    sends = ee.experiment_sends(events, P.EMAIL_CONTROL_CAMPAIGNS, P.EMAIL_TEST_CAMPAIGNS, P.EMAIL_START,
                                P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL)
    return sequential.watched_difference(sequential.daily_entries(sends, events, P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL))


def email_ordered_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lifecycle email through click, offer view and completed assessment, in this order and within 30 days."""
    wh = Warehouse(spark, base_dir)
    return email_journeys(valid_email_events(wh.email_events, "campaign_id"), wh.seller_inputs, wh.leads, wh.seller_offers, wh.assessments)


def repeat_offer_view_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The experiment's primary metric: the share of recipients who view more than one offer after an email."""
    wh = Warehouse(spark, base_dir)
    return ee.repeat_offer_views(_flags(wh), _sends(wh), wh.leads, wh.seller_offers)


def email_suppression_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses that should get no more lifecycle email, with the sends they still got."""
    wh = Warehouse(spark, base_dir)
    return eng.suppression_list(valid_email_events(wh.email_events), wh.seller_inputs, wh.leads, wh.assessments)


def campaign_send_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sends and first send date of each experiment campaign since launch, to confirm all are live."""
    wh = Warehouse(spark, base_dir)
    return ee.campaign_send_counts(wh.email_events, _campaigns(), P.EMAIL_LAUNCH)


def arm_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split check: sends and first send date per arm over every recipient, smallest arm first."""
    return ee.arm_balance(_sends(Warehouse(spark, base_dir), canonical=False))


def recipient_arm_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipients who received emails from both arms, with their sends per arm."""
    return ee.recipient_arm_overlap(_sends(Warehouse(spark, base_dir), canonical=False),
                                    P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL)


def email_arm_rate_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click rate per arm with a 95% normal interval for the experiment readout."""
    wh = Warehouse(spark, base_dir)
    return ee.arm_click_intervals(_sends(wh, canonical=False), wh.email_events)


def sample_ratio_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test that recipients split evenly between the arms."""
    return ee.sample_ratio_check(_sends(Warehouse(spark, base_dir), canonical=False),
                                 P.EMAIL_CONTROL_LABEL, P.EMAIL_TEST_LABEL)


def nearest_offer_view_after_send(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each experiment send tied to the recipient's first offer view within seven days."""
    wh = Warehouse(spark, base_dir)
    return ee.nearest_offer_view_after_send(_flags(wh), _sends(wh), wh.leads, wh.seller_offers)


def email_to_assessment_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arm: emailed qualified inputs, those holding an assessment after the first email, median lag."""
    wh = Warehouse(spark, base_dir)
    return ee.email_to_assessment_lag(_flags(wh), _sends(wh), wh.leads, wh.assessments, P.EMAIL_CONTROL_LABEL)


def campaign_daily_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and send date: messages sent, opened, clicked, bounced, unsubscribed."""
    return eng.campaign_daily_engagement(ee.canonical_events(Warehouse(spark, base_dir).email_events))


def email_click_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: exact median and 90th percentile minutes from send to first click."""
    return eng.email_click_latency(ee.canonical_events(Warehouse(spark, base_dir).email_events))


def approx_click_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: sketch-based median and 90th percentile click latency (1% rank error bound)."""
    return eng.approx_click_latency_quantiles(ee.canonical_events(Warehouse(spark, base_dir).email_events))


def recipient_weekly_send_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly recipients by send-count bucket, to watch email fatigue."""
    return eng.recipient_weekly_send_frequency(Warehouse(spark, base_dir).email_events)


def frequent_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inboxes receiving at least 0.5% of all sends, such as seed and test inboxes."""
    return eng.frequent_recipients(Warehouse(spark, base_dir).email_events)


def approx_campaign_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: exact sends and a HyperLogLog estimate of distinct recipients."""
    return eng.approx_campaign_recipients(Warehouse(spark, base_dir).email_events)


def message_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1% sample of whole messages with all their events."""
    return eng.message_sample(Warehouse(spark, base_dir).email_events)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports above.

_CONTROL = ", ".join(str(c) for c in P.EMAIL_CONTROL_CAMPAIGNS)
_TEST = ", ".join(str(c) for c in P.EMAIL_TEST_CAMPAIGNS)
_ARM = (f"CASE WHEN campaign_id IN ({_CONTROL}) THEN '{P.EMAIL_CONTROL_LABEL}' "
        f"WHEN campaign_id IN ({_TEST}) THEN '{P.EMAIL_TEST_LABEL}' END")

_EVENTS_ONCE = """ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_
                 FROM email_events) WHERE rn_ = 1
)"""

_FLAGS = f"""flags AS (
  SELECT si.email, si.input_id, si.address_token, si.created_at,
         CASE WHEN EXISTS (SELECT 1 FROM leads l JOIN assessments a ON a.flip_id = l.flip_id
                           WHERE l.input_id = si.input_id
                             AND (a.assisted_completed_at IS NOT NULL OR a.self_completed_at IS NOT NULL))
              THEN 1 ELSE 0 END::BIGINT AS held
  FROM seller_inputs si
  WHERE si.email IS NOT NULL AND list_contains(si.products, '{P.EMAIL_PRODUCT}')
)"""

_RAW_SENDS = f"""sends AS (
  SELECT *, {_ARM} AS arm FROM email_events
  WHERE event_name = 'emailSend' AND campaign_id IN ({_CONTROL}, {_TEST})
    AND created_at >= TIMESTAMP '{P.EMAIL_START}'
)"""

_SENDS = f"""sends AS (
  SELECT *, {_ARM} AS arm FROM ev
  WHERE event_name = 'emailSend' AND campaign_id IN ({_CONTROL}, {_TEST})
    AND created_at >= TIMESTAMP '{P.EMAIL_START}'
)"""

_DAILY = f"""fanout AS (
  SELECT f.email, f.held, s.message_id AS sent_msg, c.message_id AS click_msg, o.viewed_at,
         CAST(s.created_at AS DATE) AS sent_date, s.arm
  FROM flags f
  JOIN sends s ON s.email = f.email
  LEFT JOIN ev c ON c.message_id = s.message_id AND c.event_name = 'emailClick'
  LEFT JOIN leads l ON l.input_id = f.input_id
  LEFT JOIN seller_offers o ON o.lead_id = l.lead_id AND o.viewed_at >= s.created_at
), daily AS (
  SELECT sent_date, arm,
         count(DISTINCT sent_msg) AS sent,
         count(DISTINCT click_msg) AS clicked,
         count(DISTINCT CASE WHEN viewed_at IS NOT NULL THEN email END) AS offer_viewers,
         CAST(sum(held) AS BIGINT) AS held,
         count(DISTINCT email) AS recipients
  FROM fanout GROUP BY sent_date, arm
)"""

QUALIFIED_INPUT_FLAGS_SQL = f"WITH {_FLAGS} SELECT * FROM flags"

EMAIL_EXPERIMENT_DAILY_SQL = f"""WITH {_EVENTS_ONCE}, {_FLAGS}, {_SENDS}, {_DAILY}
SELECT sent_date, arm, sent, clicked,
       CAST((2 * clicked * 10000 + sent) // (2 * sent) AS DOUBLE) / 10000 AS ctr,
       offer_viewers, held, recipients, held / recipients AS held_rate
FROM daily"""

EMAIL_EXPERIMENT_READOUT_SQL = f"""WITH {_EVENTS_ONCE}, {_FLAGS}, {_SENDS}, {_DAILY},
arms AS (
  SELECT arm, CAST(sum(sent) AS BIGINT) AS emails_sent, CAST(sum(clicked) AS BIGINT) AS emails_clicked,
         CAST(sum(held) AS BIGINT) AS vas_held, CAST(sum(recipients) AS BIGINT) AS recipient_days
  FROM daily GROUP BY arm
)
SELECT arm, emails_sent, emails_clicked,
       CAST((2 * emails_clicked * 10000 + emails_sent) // nullif(2 * emails_sent, 0) AS DOUBLE) / 10000 AS email_ctr,
       vas_held, recipient_days,
       CAST((2 * vas_held * 10000 + recipient_days) // nullif(2 * recipient_days, 0) AS DOUBLE) / 10000 AS va_held_rate
FROM arms"""

EMAIL_EXPERIMENT_INTERVALS_BY_ARM_SQL = f"""WITH {_EVENTS_ONCE}, {_FLAGS}, {_SENDS}, {_DAILY},
days AS (SELECT arm, sent_date, email, sum(held) AS h FROM fanout GROUP BY ALL)
SELECT arm, count(*) AS recipient_days, CAST(sum(h) AS BIGINT) AS held, avg(h) AS held_rate,
       avg(h) - 1.959964 * stddev_samp(h) / sqrt(count(*)) AS ci_low,
       avg(h) + 1.959964 * stddev_samp(h) / sqrt(count(*)) AS ci_high
FROM days GROUP BY arm"""

REPEAT_OFFER_VIEW_READOUT_SQL = f"""WITH {_EVENTS_ONCE}, {_FLAGS}, {_SENDS}, recipients AS (
  SELECT arm, email, min(created_at) AS first_send FROM sends WHERE email IN (SELECT email FROM flags) GROUP BY ALL
), views AS (
  SELECT arm, r.email, count(DISTINCT o.offer_id) AS n
  FROM recipients r JOIN flags f ON f.email = r.email LEFT JOIN leads l ON l.input_id = f.input_id
  LEFT JOIN seller_offers o ON o.lead_id = l.lead_id AND o.viewed_at >= r.first_send
  GROUP BY ALL
)
SELECT arm, count(*) AS recipients, count(*) FILTER (WHERE n >= 1) AS viewers,
       count(*) FILTER (WHERE n >= 2) AS repeat_viewers,
       CAST((2 * count(*) FILTER (WHERE n >= 2) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS repeat_view_rate
FROM views GROUP BY arm"""

EMAIL_SUPPRESSION_LIST_SQL = r"""WITH ev AS (
  SELECT lower(trim(email, E' \t\r\n')) AS address, * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_ FROM email_events
    WHERE event_id IS NOT NULL AND message_id IS NOT NULL AND email IS NOT NULL AND created_at IS NOT NULL
      AND event_name IN ('emailSend', 'emailOpen', 'emailClick', 'emailBounce', 'emailUnSubscribe'))
  WHERE rn_ = 1
), times AS (
  SELECT address, created_at AS unsubscribed_at, NULL AS held_at FROM ev WHERE event_name = 'emailUnSubscribe'
  UNION ALL
  SELECT lower(trim(i.email, E' \t\r\n')), NULL, least(a.assisted_completed_at, a.self_completed_at)
  FROM seller_inputs i JOIN leads l USING (input_id) JOIN assessments a USING (flip_id)
), listed AS (
  SELECT address, min(unsubscribed_at) AS unsubscribed_at, min(held_at) AS held_at,
         least(min(unsubscribed_at), min(held_at)) AS since
  FROM times WHERE address <> '' GROUP BY address
)
SELECT address, unsubscribed_at, held_at, since,
       (SELECT count(DISTINCT message_id) FROM ev
        WHERE ev.address = listed.address AND event_name = 'emailSend' AND created_at > since) AS sends_since
FROM listed WHERE since IS NOT NULL"""

EXPERIMENT_DAILY_INTERVALS_SQL = f"""WITH {_EVENTS_ONCE}, {_FLAGS}, {_SENDS}, {_DAILY}
SELECT sent_date, arm, sent, clicked, clicked / sent AS ctr,
       clicked / sent - 1.959964 * sqrt((clicked / sent) * (1 - clicked / sent) / sent) AS ci_low,
       clicked / sent + 1.959964 * sqrt((clicked / sent) * (1 - clicked / sent) / sent) AS ci_high
FROM daily"""

CAMPAIGN_SEND_COUNTS_SQL = f"""SELECT CAST(campaign_id AS VARCHAR) AS campaign_id, count(DISTINCT event_id) AS sends,
       CAST(min(created_at) AS DATE) AS first_send_date
FROM email_events
WHERE event_name = 'emailSend' AND campaign_id IN ({_CONTROL}, {_TEST})
  AND created_at >= TIMESTAMP '{P.EMAIL_LAUNCH}'
GROUP BY campaign_id"""

ARM_BALANCE_SQL = f"""WITH {_RAW_SENDS}
SELECT arm, CAST(min(created_at) AS DATE) AS first_send_date, count(DISTINCT event_id) AS sends
FROM sends GROUP BY arm ORDER BY sends, arm"""

RECIPIENT_ARM_OVERLAP_SQL = f"""WITH {_RAW_SENDS}
SELECT email,
       count(DISTINCT CASE WHEN arm = '{P.EMAIL_CONTROL_LABEL}' THEN message_id END) AS control_sends,
       count(DISTINCT CASE WHEN arm = '{P.EMAIL_TEST_LABEL}' THEN message_id END) AS test_sends,
       min(created_at) AS first_send_at
FROM sends GROUP BY email
HAVING control_sends > 0 AND test_sends > 0"""

EMAIL_ARM_RATE_INTERVALS_SQL = f"""WITH {_RAW_SENDS},
per_arm AS (
  SELECT arm, count(DISTINCT message_id) AS sent,
         count(DISTINCT CASE WHEN message_id IN (SELECT message_id FROM email_events WHERE event_name = 'emailClick')
                             THEN message_id END) AS clicked
  FROM sends GROUP BY arm
)
SELECT arm, sent, clicked, clicked / sent AS ctr,
       clicked / sent - 1.959964 * sqrt((clicked / sent) * (1 - clicked / sent) / sent) AS ci_low,
       clicked / sent + 1.959964 * sqrt((clicked / sent) * (1 - clicked / sent) / sent) AS ci_high
FROM per_arm"""

NEAREST_OFFER_VIEW_AFTER_SEND_SQL = f"""WITH {_EVENTS_ONCE}, {_FLAGS}, {_SENDS},
msg AS (
  SELECT message_id, arg_min(arm, (created_at, arm, email)) AS arm, arg_min(email, (created_at, arm, email)) AS email,
         min(created_at) AS sent_at
  FROM sends WHERE email IN (SELECT email FROM flags) GROUP BY message_id
), views AS (
  SELECT DISTINCT f.email, o.viewed_at FROM flags f JOIN leads l ON l.input_id = f.input_id
  JOIN seller_offers o ON o.lead_id = l.lead_id WHERE o.viewed_at IS NOT NULL
)
SELECT m.message_id, m.arm, m.email, m.sent_at, min(v.viewed_at) AS first_view_at,
       date_diff('microsecond', m.sent_at, min(v.viewed_at)) / 3600000000.0 AS hours_to_view
FROM msg m LEFT JOIN views v ON v.email = m.email AND v.viewed_at >= m.sent_at
                             AND v.viewed_at < m.sent_at + INTERVAL 7 DAY
GROUP BY m.message_id, m.arm, m.email, m.sent_at"""

CAMPAIGN_DAILY_ENGAGEMENT_SQL = f"""WITH {_EVENTS_ONCE}, msg AS (
  SELECT message_id, arg_min(campaign_id, (created_at, campaign_id)) AS campaign_id, min(created_at) AS send_at
  FROM ev WHERE event_name = 'emailSend' GROUP BY message_id
), r AS (
  SELECT message_id,
         bool_or(event_name = 'emailOpen') AS opened, bool_or(event_name = 'emailClick') AS clicked,
         bool_or(event_name = 'emailBounce') AS bounced, bool_or(event_name = 'emailUnSubscribe') AS unsubscribed
  FROM ev GROUP BY message_id
)
SELECT campaign_id, CAST(send_at AS DATE) AS send_date, count(*) AS sends,
       count(*) FILTER (WHERE opened) AS opened, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE bounced) AS bounced, count(*) FILTER (WHERE unsubscribed) AS unsubscribed,
       CAST((2 * count(*) FILTER (WHERE clicked) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS click_rate
FROM msg LEFT JOIN r USING (message_id)
GROUP BY campaign_id, CAST(send_at AS DATE)"""

_LATENCY = f"""{_EVENTS_ONCE}, msg AS (
  SELECT message_id, arg_min(campaign_id, (created_at, campaign_id)) AS campaign_id, min(created_at) AS send_at
  FROM ev WHERE event_name = 'emailSend' GROUP BY message_id
), lat AS (
  SELECT m.message_id, m.campaign_id,
         date_diff('microsecond', m.send_at, min(c.created_at)) / 60000000.0 AS minutes
  FROM msg m JOIN ev c ON c.message_id = m.message_id AND c.event_name = 'emailClick'
                                 AND c.created_at >= m.send_at
  GROUP BY m.message_id, m.campaign_id, m.send_at
)"""

EMAIL_CLICK_LATENCY_SQL = f"""WITH {_LATENCY}, ranked AS (
  SELECT campaign_id, minutes, row_number() OVER (PARTITION BY campaign_id ORDER BY minutes) AS rn,
         count(*) OVER (PARTITION BY campaign_id) AS n
  FROM lat
)
SELECT campaign_id, count(*) AS clicked_messages, quantile_cont(minutes, 0.5) AS p50_minutes,
       min(minutes) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90_minutes
FROM ranked GROUP BY campaign_id"""

RECIPIENT_WEEKLY_SEND_FREQUENCY_SQL = """WITH per AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, email, count(DISTINCT message_id) AS sends
  FROM email_events WHERE event_name = 'emailSend' GROUP BY 1, 2
)
SELECT week_start,
       CASE WHEN sends = 1 THEN '1' WHEN sends <= 3 THEN '2-3' WHEN sends <= 7 THEN '4-7' ELSE '8+' END AS bucket,
       count(*) AS recipients, CAST(sum(sends) AS BIGINT) AS sends
FROM per GROUP BY 1, 2"""

FREQUENT_RECIPIENTS_SQL = """WITH s AS (SELECT DISTINCT event_id, email FROM email_events WHERE event_name = 'emailSend'),
per AS (SELECT email, count(DISTINCT event_id) AS n FROM s GROUP BY email)
SELECT email, CAST(n AS DOUBLE) AS sends_estimate FROM per
WHERE n >= 0.005 * (SELECT count(DISTINCT event_id) FROM s)"""

_VALID_EVENTS = """ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_ FROM email_events
    WHERE event_id IS NOT NULL AND message_id IS NOT NULL AND email IS NOT NULL AND created_at IS NOT NULL
      AND event_name IN ('emailSend', 'emailOpen', 'emailClick', 'emailBounce', 'emailUnSubscribe')) WHERE rn_ = 1
)"""

EMAIL_EXPERIMENT_DAILY_WATCH_SQL = f"""WITH {_VALID_EVENTS}, {_SENDS}, entries AS (
  SELECT *, CAST(created_at AS DATE) AS entered FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at, arm, message_id) AS place FROM sends) WHERE place = 1
), days AS (SELECT DISTINCT entered AS d FROM entries), counts AS (
  SELECT d, count(*) FILTER (WHERE arm = '{P.EMAIL_CONTROL_LABEL}') AS nc,
         count(*) FILTER (WHERE arm = '{P.EMAIL_CONTROL_LABEL}' AND clicked) AS cc,
         count(*) FILTER (WHERE arm = '{P.EMAIL_TEST_LABEL}') AS nt,
         count(*) FILTER (WHERE arm = '{P.EMAIL_TEST_LABEL}' AND clicked) AS ct
  FROM (SELECT d, arm, EXISTS (SELECT 1 FROM ev WHERE ev.message_id = e.message_id AND event_name = 'emailClick'
                                                 AND CAST(ev.created_at AS DATE) <= d) AS clicked
        FROM days JOIN entries e ON entered <= d) GROUP BY d
), rates AS (
  SELECT *, (cc + ct) / (nc + nt) AS p, ct / nullif(nt, 0) - cc / nullif(nc, 0) AS diff,
         p * (1 - p) * (1 / nullif(nc, 0) + 1 / nullif(nt, 0)) AS v FROM counts
), ratios AS (
  SELECT *, CASE WHEN v > 0 THEN ln(v / (v + 0.0001)) / 2 + diff * diff * 0.0001 / (2 * v * (v + 0.0001)) ELSE 0 END AS ratio FROM rates
)
SELECT d AS watch_date, nc AS control_recipients, cc AS control_clicked, nt AS test_recipients, ct AS test_clicked,
       exp(-greatest(max(ratio) OVER (ORDER BY d), 0)) AS p_value, p_value <= 0.05 AS stop
FROM ratios"""

EMAIL_ORDERED_JOURNEYS_SQL = f"""WITH {_VALID_EVENTS}, sends AS (
  SELECT message_id, campaign_id, email, created_at AS sent_at, created_at + INTERVAL 30 DAY AS until FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY created_at) AS place FROM ev WHERE event_name = 'emailSend') WHERE place = 1
), clicked AS (
  SELECT s.*, min(c.created_at) AS clicked_at FROM sends s LEFT JOIN ev c
    ON c.message_id = s.message_id AND c.event_name = 'emailClick' AND c.created_at >= sent_at AND c.created_at < until GROUP BY ALL
), sold AS (SELECT DISTINCT i.email, l.lead_id, l.flip_id FROM seller_inputs i JOIN leads l USING (input_id)),
views AS (SELECT DISTINCT email, viewed_at FROM sold JOIN seller_offers USING (lead_id)),
held AS (
  SELECT email, assisted_completed_at AS done_at FROM sold JOIN assessments USING (flip_id)
  UNION SELECT email, self_completed_at FROM sold JOIN assessments USING (flip_id)
), viewed AS (
  SELECT c.*, min(viewed_at) AS offer_viewed_at FROM clicked c LEFT JOIN views v
    ON v.email = c.email AND viewed_at >= clicked_at AND viewed_at < until GROUP BY ALL
)
SELECT v.message_id, v.campaign_id, v.email, v.sent_at, v.clicked_at, v.offer_viewed_at, min(done_at) AS held_at
FROM viewed v LEFT JOIN held h ON h.email = v.email AND done_at >= offer_viewed_at AND done_at < until GROUP BY ALL"""
