"""Batch loads of raw exports into clean warehouse tables.

Each load validates rows, writes rejected rows with a reason to a
quarantine table, de-duplicates and writes the clean table.  Writes
overwrite (whole table, or the partitions a batch owns), so rerunning a
load on the same input leaves the same tables.
"""

from growthlens.loads.tables import (
    email_events_load, page_views_incremental_load, seller_inputs_load, upsert_latest_snapshots,
    buyer_offers_latest_upsert, valid_email_events,
)
from growthlens.loads.versions import merge_versions, offer_version_history, versions

__all__ = ["email_events_load", "page_views_incremental_load", "seller_inputs_load",
           "upsert_latest_snapshots", "buyer_offers_latest_upsert", "valid_email_events",
           "versions", "merge_versions", "offer_version_history"]
