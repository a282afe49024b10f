"""Identity clusters: hand-made graphs and random graphs against a union-find brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.operators import identity as idn
from tests.rows import frame


def _union_find_labels(nodes: list[str], edges: list[tuple[str, str]]) -> dict[str, str]:
    parent = {n: n for n in nodes}

    def root(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for n in nodes:
        members.setdefault(root(n), []).append(n)
    return {n: min(group) for group in members.values() for n in group}


def _labels(spark, nodes, edges) -> dict[str, str]:
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "a string, b string")
    return {r.node: r.label for r in idn.connected_components(node_df, edge_df).collect()}


def test_long_chain_star_cycle_and_isolated_nodes(spark):
    chain = [f"c{i:02d}" for i in range(40)]
    # Linked from the far end, so the smallest key must travel the whole chain.
    chain_edges = [(chain[i + 1], chain[i]) for i in reversed(range(len(chain) - 1))]
    star_edges = [("s0", f"s{i}") for i in range(1, 9)] + [("s5", "s5")]
    cycle_edges = [("y3", "y1"), ("y1", "y2"), ("y2", "y4"), ("y4", "y3")]
    nodes = chain + [f"s{i}" for i in range(9)] + ["y1", "y2", "y3", "y4", "lonely"]
    edges = chain_edges + star_edges + cycle_edges + chain_edges[:3]  # repeated edges
    got = _labels(spark, nodes, edges)
    assert got == _union_find_labels(nodes, edges)
    assert got["c39"] == "c00" and got["s8"] == "s0" and got["y4"] == "y1" and got["lonely"] == "lonely"


def test_rounds_write_little_more_than_the_graph(spark, monkeypatch):
    nodes = [f"c{i:03d}" for i in range(300)]
    edges = list(zip(nodes, nodes[1:]))
    kind, written = type(spark.range(0)), []
    checkpoint = kind.checkpoint

    def counted(self, *args, **kwargs):
        out = checkpoint(self, *args, **kwargs)
        written.append(out.count())
        return out

    monkeypatch.setattr(kind, "checkpoint", counted)
    assert set(_labels(spark, nodes, edges).values()) == {"c000"}
    assert sum(written) <= 5 * (len(nodes) + len(edges))


def test_repeated_inputs_and_accounts_give_each_node_once(spark):
    row = {"input_id": "i1", "visitor_id": "v1", "email": "a@x", "customer_id": 7}
    inputs = frame(spark, "seller_inputs", [row, row, row | {"visitor_id": "v2"}])
    app_users = frame(spark, "app_users", [{"app_user_id": 70, "customer_id": 7}] * 2)
    web_accounts = frame(spark, "web_accounts", [{"web_user_id": 700, "app_user_id": 71}] * 2)
    rows = idn.identity_clusters(inputs, app_users, web_accounts).collect()
    assert sorted((r.node_type, r.node_value, r.cluster_id) for r in rows) == [
        ("app_user", "70", "app_user:70"), ("app_user", "71", "app_user:71"), ("customer", "7", "app_user:70"),
        ("email", "a@x", "app_user:70"), ("input", "i1", "app_user:70"), ("visitor", "v1", "app_user:70"),
        ("visitor", "v2", "app_user:70"), ("web_user", "700", "app_user:71")]


def test_no_edges_gives_every_node_its_own_cluster(spark):
    assert _labels(spark, ["b", "a"], []) == {"a": "a", "b": "b"}


@settings(max_examples=12, deadline=None)
@given(st.integers(1, 25).flatmap(lambda k: st.tuples(
    st.just(k), st.lists(st.tuples(st.integers(0, k - 1), st.integers(0, k - 1)), max_size=3 * k))))
def test_matches_union_find_on_random_graphs(spark, graph):
    k, pairs = graph
    nodes = [f"n{i:02d}" for i in range(k)]
    edges = [(nodes[a], nodes[b]) for a, b in pairs]
    assert _labels(spark, nodes, edges) == _union_find_labels(nodes, edges)


def test_clusters_join_inputs_accounts_and_skip_null_links(spark):
    inputs = frame(spark, "seller_inputs", [
        {"input_id": "i1", "visitor_id": "v1", "email": "a@x", "customer_id": None},
        {"input_id": "i2", "visitor_id": "v2", "email": "a@x", "customer_id": 7},
        {"input_id": "i3", "visitor_id": None, "email": None, "customer_id": None},
    ])
    app_users = frame(spark, "app_users", [{"app_user_id": 70, "customer_id": 7}, {"app_user_id": 80, "customer_id": None}])
    web_accounts = frame(spark, "web_accounts", [{"web_user_id": 700, "app_user_id": 70},
                                                 {"web_user_id": 800, "app_user_id": None}])
    rows = idn.identity_clusters(inputs, app_users, web_accounts).collect()
    got = {(r.node_type, r.node_value): r.cluster_id for r in rows}
    linked = {("input", "i1"), ("input", "i2"), ("visitor", "v1"), ("visitor", "v2"), ("email", "a@x"),
              ("customer", "7"), ("app_user", "70"), ("web_user", "700")}
    assert {got[n] for n in linked} == {"app_user:70"}
    assert got[("input", "i3")] == "input:i3"
    assert got[("app_user", "80")] == "app_user:80" and got[("web_user", "800")] == "web_user:800"
    assert len(got) == len(rows) == len(linked) + 3
    by_visitor = {r.visitor_id: (r.customers, r.primary_customer_id, r.cluster_size)
                  for r in idn.visitor_customer_map(idn.identity_clusters(inputs, app_users, web_accounts)).collect()}
    assert by_visitor == {"v1": (1, 7, 8), "v2": (1, 7, 8)}
