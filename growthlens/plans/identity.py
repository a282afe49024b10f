"""Identity-resolution reports.

Functions take ``(spark, base_dir)``; ``*_SQL`` constants state the same
reports in plain SQL (DuckDB dialect, a recursive reachability query) for
independent checking on small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import identity as idn
from growthlens.session import shared_dir
from growthlens.sources import Warehouse


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected identity clusters over visitors, inputs, emails, customers, app and web accounts."""
    shared_dir(spark)  # the label rounds checkpoint to the shared folder
    wh = Warehouse(spark, base_dir)
    return idn.identity_clusters(wh.seller_inputs, wh.app_users, wh.web_accounts)


def visitor_customer_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visitor: customers in its identity cluster and the primary (smallest) customer id."""
    return idn.visitor_customer_map(identity_clusters(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_GRAPH = """edges AS (
  SELECT 'input:' || input_id AS a, 'visitor:' || visitor_id AS b FROM seller_inputs WHERE visitor_id IS NOT NULL
  UNION SELECT 'input:' || input_id, 'email:' || email FROM seller_inputs WHERE email IS NOT NULL
  UNION SELECT 'input:' || input_id, 'customer:' || CAST(customer_id AS VARCHAR) FROM seller_inputs WHERE customer_id IS NOT NULL
  UNION SELECT 'app_user:' || CAST(app_user_id AS VARCHAR), 'customer:' || CAST(customer_id AS VARCHAR)
        FROM app_users WHERE customer_id IS NOT NULL
  UNION SELECT 'web_user:' || CAST(web_user_id AS VARCHAR), 'app_user:' || CAST(app_user_id AS VARCHAR)
        FROM web_accounts WHERE app_user_id IS NOT NULL
), und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
nodes AS (
  SELECT 'input:' || input_id AS node FROM seller_inputs WHERE input_id IS NOT NULL
  UNION SELECT 'app_user:' || CAST(app_user_id AS VARCHAR) FROM app_users
  UNION SELECT 'web_user:' || CAST(web_user_id AS VARCHAR) FROM web_accounts
  UNION SELECT a FROM und
), reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT u.b, r.label FROM reach r JOIN und u ON u.a = r.node
), clusters AS (
  SELECT node, min(label COLLATE "C") AS cluster_id FROM reach GROUP BY node
)"""

IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {_GRAPH}
SELECT split_part(node, ':', 1) AS node_type, substr(node, strpos(node, ':') + 1) AS node_value, cluster_id
FROM clusters"""

VISITOR_CUSTOMER_MAP_SQL = f"""WITH RECURSIVE {_GRAPH}, c AS (
  SELECT split_part(node, ':', 1) AS node_type, substr(node, strpos(node, ':') + 1) AS node_value, cluster_id
  FROM clusters
), per AS (
  SELECT cluster_id, count(*) AS cluster_size, count(*) FILTER (WHERE node_type = 'customer') AS customers,
         min(TRY_CAST(node_value AS BIGINT)) FILTER (WHERE node_type = 'customer') AS primary_customer_id
  FROM c GROUP BY cluster_id
)
SELECT c.node_value AS visitor_id, per.customers, per.primary_customer_id, per.cluster_size
FROM c JOIN per USING (cluster_id) WHERE c.node_type = 'visitor'"""
