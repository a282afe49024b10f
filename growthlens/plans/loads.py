"""Load jobs bound to a warehouse folder.

Each function takes ``(spark, base_dir)``, writes its clean table (and
quarantine) under the session's shared folder, tagged by the source
folder, and returns the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens import loads
from growthlens.session import dataset_tag, output_dir
from growthlens.sources import Warehouse


def _dir(spark: SparkSession, base_dir: str, job: str, part: str) -> str:
    return output_dir(spark, "loads", job, dataset_tag(base_dir), part)


def email_events_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the email export into a clean table, one row per event, invalid rows quarantined."""
    return loads.email_events_load(Warehouse(spark, base_dir).email_events,
                                   _dir(spark, base_dir, "email_events", "table"),
                                   _dir(spark, base_dir, "email_events", "quarantine"))


def seller_inputs_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load address inputs with a market check, quarantining rows that break the input key."""
    wh = Warehouse(spark, base_dir)
    return loads.seller_inputs_load(wh.seller_inputs, wh.markets,
                                    _dir(spark, base_dir, "seller_inputs", "table"),
                                    _dir(spark, base_dir, "seller_inputs", "quarantine"))


def buyer_offers_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge offer snapshots into a current-state table where the newest snapshot wins."""
    return loads.buyer_offers_latest_upsert(Warehouse(spark, base_dir).buyer_offers,
                                            _dir(spark, base_dir, "buyer_offers", "table"))


def offer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge offer snapshots into the change history: one row per version, with the period in which it held."""
    return loads.offer_version_history(Warehouse(spark, base_dir).buyer_offers,
                                       _dir(spark, base_dir, "offer_versions", "table"))


def page_views_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append page views in arrival batches, resuming after the last committed batch."""
    return loads.page_views_incremental_load(Warehouse(spark, base_dir).page_views,
                                             _dir(spark, base_dir, "page_views", "table"),
                                             _dir(spark, base_dir, "page_views", "quarantine"),
                                             _dir(spark, base_dir, "page_views", "state"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

EMAIL_EVENTS_LOAD_SQL = """SELECT * EXCLUDE (rn_), CAST(created_at AS DATE) AS event_date FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_ FROM email_events
  WHERE event_id IS NOT NULL AND message_id IS NOT NULL AND email IS NOT NULL AND created_at IS NOT NULL
    AND event_name IN ('emailSend', 'emailOpen', 'emailClick', 'emailBounce', 'emailUnSubscribe')
) WHERE rn_ = 1"""

SELLER_INPUTS_LOAD_SQL = """SELECT s.*, s.market_code IN (SELECT market_code FROM markets) IS TRUE AS market_known,
       CAST(s.created_at AS DATE) AS created_date
FROM seller_inputs s
WHERE s.input_id IS NOT NULL AND s.created_at IS NOT NULL
  AND s.input_id NOT IN (SELECT input_id FROM seller_inputs WHERE input_id IS NOT NULL
                         GROUP BY input_id HAVING count(*) > 1)"""

BUYER_OFFERS_LATEST_UPSERT_SQL = """SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY snapshot_at DESC) AS rn_ FROM buyer_offers
) WHERE rn_ = 1"""

_OFFER_STATE = ("created_at, in_review_at, canceled_at, cancel_reason, cancel_description, price, submitted_price, "
                "property_id, flip_token, history_json")

OFFER_VERSION_HISTORY_SQL = f"""WITH s AS (
  SELECT offer_id, snapshot_at, max(row({_OFFER_STATE})) AS state FROM buyer_offers GROUP BY ALL
), runs AS (
  SELECT *, lag(state) OVER w IS DISTINCT FROM state OR row_number() OVER w = 1 AS is_new FROM s
  WINDOW w AS (PARTITION BY offer_id ORDER BY snapshot_at)
), starts AS (SELECT offer_id, snapshot_at FROM runs WHERE is_new)
SELECT offer_id, row_number() OVER w AS version, snapshot_at AS valid_from, lead(snapshot_at) OVER w AS valid_to,
       {_OFFER_STATE}
FROM starts JOIN (SELECT DISTINCT * FROM buyer_offers) USING (offer_id, snapshot_at)
WINDOW w AS (PARTITION BY offer_id ORDER BY snapshot_at)"""

PAGE_VIEWS_INCREMENTAL_LOAD_SQL = """SELECT * EXCLUDE (rn_), received_at - viewed_at > INTERVAL 24 HOUR AS is_late FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_ FROM page_views
  WHERE feed IN ('ios', 'android', 'web_legacy', 'web')
) WHERE rn_ = 1"""
