"""Identity resolution: connected components over visitors, inputs, emails,
customers, app accounts and web accounts.

Nodes are typed keys ``type:value``; each component is labelled by its
smallest key (binary string order, which is code-point order for UTF-8).
Components are found by contracting the graph in rounds (after Boegeholz,
Brand and Todor, "In-database connected component analysis", 2020): every
node joins one of its neighbours or stays, whichever comes first in an order
drawn anew for the round, and the next round sees only the links between the
groups that this makes.  A round leaves at most three quarters of the nodes
on average, whatever the graph's shape, so all rounds together move little
more than the first.  Keys are text, so the rounds use numbers in their place.

A round is one grouped minimum (map-side combined, so a node with millions of
links, such as a shared test inbox, never gathers its neighbours in one task),
two joins and one distinct.  Its tables are checkpointed to the shared
checkpoint folder to cut lineage.  Rounds continue until no link is left; there
is no round cap, so the result is always the exact component labelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def node_key(kind: str, value) -> F.Column:
    return F.concat(F.lit(f"{kind}:"), value.cast("string"))


def identity_edges(inputs: DataFrame, app_users: DataFrame, web_accounts: DataFrame) -> DataFrame:
    """Undirected identity links as (a, b) node keys, repeats included; NULL ends are dropped."""
    inp = node_key("input", F.col("input_id"))
    parts = [
        inputs.where(F.col("visitor_id").isNotNull()).select(inp.alias("a"), node_key("visitor", F.col("visitor_id")).alias("b")),
        inputs.where(F.col("email").isNotNull()).select(inp.alias("a"), node_key("email", F.col("email")).alias("b")),
        inputs.where(F.col("customer_id").isNotNull()).select(inp.alias("a"), node_key("customer", F.col("customer_id")).alias("b")),
        app_users.where(F.col("customer_id").isNotNull()).select(
            node_key("app_user", F.col("app_user_id")).alias("a"), node_key("customer", F.col("customer_id")).alias("b")),
        web_accounts.where(F.col("app_user_id").isNotNull()).select(
            node_key("web_user", F.col("web_user_id")).alias("a"), node_key("app_user", F.col("app_user_id")).alias("b")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("a").isNotNull() & F.col("b").isNotNull())


def identity_nodes(inputs: DataFrame, app_users: DataFrame, web_accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node key once, including isolated inputs and accounts."""
    parts = [
        inputs.where(F.col("input_id").isNotNull()).select(node_key("input", F.col("input_id")).alias("node")),
        app_users.where(F.col("app_user_id").isNotNull()).select(node_key("app_user", F.col("app_user_id")).alias("node")),
        web_accounts.where(F.col("web_user_id").isNotNull()).select(node_key("web_user", F.col("web_user_id")).alias("node")),
        edges.select(F.col("b").alias("node")),  # the other ends are inputs and accounts
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _written(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with its true size.

    A plain checkpoint passes on the size that Spark estimates, for a join the
    product of both sides; from round to round it would grow beyond all bounds,
    and so would the time to plan.
    """
    held = df.persist()
    held.count()
    written = held.select("*").checkpoint()
    held.unpersist()
    return written


def _joined_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every number that ``links`` (a, b) ties to another; ``group`` is one of the component's numbers."""
    def apart(ends: DataFrame) -> DataFrame:
        return ends.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    links, steps = _written(apart(links)), []
    while not steps or not links.isEmpty():
        def place(node: str, turn: int = len(steps)) -> F.Column:
            return F.xxhash64(F.lit(turn), F.col(node))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", place("b")).alias("b"))
        step = _written(first.select(
            F.col("a").alias("id"), F.when(place("a") < place("b"), F.col("a")).otherwise(F.col("b")).alias("group")))
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("group", end)
        links = _written(apart(links).distinct())
        steps.append(step)
    # From the last round back, so that a large component's members meet its name in small tables first.
    groups = steps.pop()
    for step in reversed(steps):
        later = groups.select(F.col("id").alias("group"), F.col("group").alias("last"))
        groups = step.join(later, "group", "left").select("id", F.coalesce("last", "group").alias("group"))
    return groups


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node key of the node's component.

    ``nodes`` holds both ends of every edge.  Uses reliable checkpoints, so the
    session needs a checkpoint folder on shared storage (``spark.checkpoint.dir``).
    """
    if nodes.schema["node"].dataType.simpleString() == "bigint":
        numbered, links = nodes.select("node", F.col("node").alias("id")), edges.select("a", "b")
    else:
        numbered = nodes.select("node", F.monotonically_increasing_id().alias("id")).checkpoint()
        links = edges.select("a", "b")
        for end in ("a", "b"):
            links = links.join(numbered.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("id", end)
    members = (numbered.join(_joined_groups(links), "id", "left")
               .select("node", F.coalesce("group", "id").alias("group")).checkpoint())
    # Written first, so that the join can split the members of a large component among tasks.
    labels = members.groupBy("group").agg(F.min("node").alias("label")).checkpoint()
    return members.join(labels, "group").select("node", "label")


def identity_clusters(inputs: DataFrame, app_users: DataFrame, web_accounts: DataFrame) -> DataFrame:
    """One row per node: node_type, node_value and cluster_id (smallest key of its component)."""
    edges = identity_edges(inputs, app_users, web_accounts)
    nodes = identity_nodes(inputs, app_users, web_accounts, edges)
    labels = connected_components(nodes, edges)
    return labels.select(F.substring_index("node", ":", 1).alias("node_type"),
                         F.expr("substring(node, instr(node, ':') + 1)").alias("node_value"),
                         F.col("label").alias("cluster_id"))


def visitor_customer_map(clusters: DataFrame) -> DataFrame:
    """Per visitor: customers in its cluster, the smallest customer id, and cluster size."""
    per_cluster = clusters.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.count(F.when(F.col("node_type") == "customer", 1)).alias("customers"),
        F.min(F.when(F.col("node_type") == "customer", F.col("node_value").try_cast("bigint"))).alias("primary_customer_id"))
    visitors = clusters.where(F.col("node_type") == "visitor").select(F.col("node_value").alias("visitor_id"), "cluster_id")
    return visitors.join(per_cluster, "cluster_id").select("visitor_id", "customers", "primary_customer_id", "cluster_size")
