"""Graph jobs against plain-Python versions of the same algorithms.

The edges come from the DuckDB statements of resolve_inputs, transaction_edges
and address_flows, so only the graph algorithms are under test here.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import COINBASE_INDEX, ZERO_HASH
from ledgerflow.operators import graph as G
from ledgerflow.plans import ledger_jobs as J
from ledgerflow.plans import reference_sql

from test_reference_sql import duck_rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _clusters(resolved_rows):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tx = defaultdict(set)
    for tx, _idx, _val, addr in resolved_rows:
        if addr is not None:
            by_tx[tx].add(addr)
            parent.setdefault(addr, addr)
    for addrs in by_tx.values():
        first, *rest = sorted(addrs)
        for a in rest:
            ra, rb = find(a), find(first)
            if ra != rb:
                parent[ra] = rb
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    out = {}
    for group in members.values():
        cid = min(group, key=lambda s: s.encode())
        for a in group:
            out[a] = (cid, len(group))
    return out


def test_address_clusters(spark, tables_dir):
    resolved = duck_rows(tables_dir, reference_sql.statement("resolve_inputs"))
    want = _clusters(resolved)
    got = {r["address"]: (r["cluster_id"], r["cluster_size"])
           for r in J.address_clusters_job(spark, tables_dir).collect()}
    assert got == want


def test_taint_reachability(spark, tables_dir):
    seeds = {r["tx_hash"] for r in J.watched_outputs_job(spark, tables_dir).select("tx_hash").collect()}
    edges = duck_rows(tables_dir, reference_sql.statement("transaction_edges"))
    nxt = defaultdict(set)
    for src, _v, dst, _t in edges:
        nxt[src].add(dst)
    hops = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for v in nxt[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                q.append(v)
    got = {r["tx_hash"]: r["hops"] for r in J.taint_reachability_job(spark, tables_dir).collect()}
    assert got == hops


def test_tx_ancestry_depth(spark, tables_dir):
    edges = duck_rows(tables_dir, reference_sql.statement("transaction_edges"))
    parents = defaultdict(set)
    for src, _v, dst, _t in edges:
        if src != dst:  # a transaction naming itself as funder is damage, not funding
            parents[dst].add(src)
    memo: dict[str, int] = {}

    def depth(t):
        stack = [t]
        while stack:
            x = stack[-1]
            todo = [p for p in parents[x] if p not in memo]
            if todo:
                stack.extend(todo)
                continue
            stack.pop()
            memo[x] = 1 + max((memo[p] for p in parents[x]), default=-1)
        return memo[t]

    txs = {r[0] for r in duck_rows(tables_dir, "SELECT DISTINCT tx_hash FROM ledger_transactions")}
    want = {t: depth(t) for t in txs}
    got = {r["tx_hash"]: r["depth"] for r in J.tx_ancestry_depth_job(spark, tables_dir).collect()}
    assert got == want


def test_address_pagerank(spark, tables_dir):
    flows = duck_rows(tables_dir, reference_sql.statement("address_flows"))
    pairs = {(a, b) for a, b, _v, _t in flows if a is not None and b is not None and a != b}
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    ix = {a: i for i, a in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = np.zeros(n)
    for a, _ in pairs:
        out[ix[a]] += 1
    # Solve the linear system exactly: PR = (1-d)/N + d (M PR + (D . PR)/N).
    m = np.zeros((n, n))
    for a, b in pairs:
        m[ix[b], ix[a]] += 1.0 / out[ix[a]]
    dangling = (out == 0).astype(float)
    a_mat = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a_mat, np.full(n, (1 - d) / n))
    got = {r["address"]: r["score"] for r in J.address_pagerank_job(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    for a in nodes:
        assert got[a] == pytest.approx(exact[ix[a]], rel=1e-3)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_depth_beside_circles_and_after_a_long_chain(spark):
    """Made-up funding: a circle, what it funds, a self-payment, a chain of 25 and a short cut along it."""
    edges = [("d", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "after"), ("d", "after"), ("d", "d"), ("d", "e"), ("d", "e")]
    edges += [(f"n{k}", f"n{k + 1}") for k in range(25)] + [("n0", "n25"), ("n24", "n20x")]
    frame = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("alone",), ("a",), ("a",)], "node string")
    got = {r["node"]: r["depth"] for r in G.longest_path_depth(nodes, frame).collect()}
    want = {"alone": 0, "d": 0, "e": 1, "a": None, "b": None, "c": None, "after": None, "n20x": 25}
    assert got == want | {f"n{k}": k for k in range(26)}


def test_shares_along_a_chain_a_split_and_a_circle(spark):
    """Made-up shares: s is tainted whole; x and y fund each other in part."""
    edges = [("s", "half", 0.5), ("half", "end", 0.25), ("s", "end", 0.75), ("s", "x", 0.2), ("x", "y", 0.9), ("y", "x", 0.5),
             ("loop", "loop", 1.0), ("clean", "end", 0.0)]
    given = spark.createDataFrame([("s", 1.0), ("clean", 0.0), ("y", 0.05)], "node string, share double")
    got = {r["node"]: r["share"] for r in G.carried_shares(given, spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    x = (0.2 + 0.5 * 0.05) / (1 - 0.45)  # x = 0.2 + y / 2 and y = 0.05 + 0.9 x
    assert got == pytest.approx({"s": 1.0, "half": 0.5, "end": 0.875, "x": x, "y": 0.05 + 0.9 * x})


def test_components_of_a_long_chain(spark):
    """A path of 300 nodes is one component, however many rounds that takes."""
    edges = spark.range(299).select(F.col("id").cast("string").alias("src"),
                                    (F.col("id") + 1).cast("string").alias("dst"))
    nodes = spark.range(300).select(F.col("id").cast("string").alias("node"))
    labels = {r["label"] for r in G.connected_components(nodes, edges).collect()}
    assert labels == {"0"}


def test_cluster_flows(spark, tables_dir):
    resolved = duck_rows(tables_dir, reference_sql.statement("resolve_inputs"))
    cluster = {a: cid for a, (cid, _n) in _clusters(resolved).items()}
    flows = duck_rows(tables_dir, reference_sql.statement("address_flows"))
    want: dict = {}
    for a, b, v, _t in flows:
        if a is None or b is None or v is None:
            continue
        key = (cluster.get(a, a), cluster.get(b, b))
        n, total = want.get(key, (0, 0.0))
        want[key] = (n + 1, total + v)
    rows = J.cluster_flows_job(spark, tables_dir).collect()
    got = {(r["payer_cluster"], r["payee_cluster"]): (r["flows"], r["total_value"]) for r in rows}
    assert set(got) == set(want)
    for k, (n, total) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(total, rel=1e-9)
    assert all(r["internal"] == (r["payer_cluster"] == r["payee_cluster"]) for r in rows)


def test_peel_chains(spark):
    """Labels made up for the test: a chain of seven, one cut by a second spender, a circle, a tie and a lone step."""
    outs, refs = [], []

    def step(tx, spends, values, times=1):
        outs.extend((tx, i, v, None) for i, v in enumerate(values) for _ in range(times))
        refs.extend((tx, k, prev, index, None) for k, (prev, index) in enumerate(spends))

    step("a0", [("unknown", 3)], [100, 5], times=2)
    for k in range(1, 7):
        step(f"a{k}", [(f"a{k - 1}", 0)], [100 - 10 * k, 7])
    step("a7", [("a6", 1)], [3, 4])                     # spends the payment, not the rest
    step("b0", [(ZERO_HASH, COINBASE_INDEX)], [50, 1])  # a coinbase is no step
    step("b1", [("b0", 0)], [20, 20])                   # a tie: the first output is the rest
    step("b2", [("b1", 0)], [12, 8])
    step("b3", [("b2", 0)], [6, 5])
    step("b4", [("b2", 0)], [6, 5])                     # spent twice: nobody follows b2
    step("c0", [("c1", 1)], [1, 9])
    step("c1", [("c0", 1)], [2, 9])
    step("d0", [("a5", 1), ("a4", 1)], [9, 3])          # two inputs
    o = spark.createDataFrame(outs, "tx_hash string, output_index long, output_value long, output_address string")
    r = spark.createDataFrame(refs, "tx_hash string, input_index long, prev_tx_hash string, output_index long, timestamp timestamp")
    got = sorted(tuple(x) for x in G.peel_chains(o, r).collect())
    assert got == [("a0", "a6", 7, 5 + 6 * 7, 40), ("b1", "b2", 2, 28, 12)]


def test_rounds_move_nodes_and_not_edges(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = G._dealt(spark.range(1000).select((F.col("id") % 10).alias("src"), F.col("id").alias("dst")), 1000)
        met = spark.range(5).withColumnRenamed("id", "node").join(edges, F.col("node") == F.col("src"))
        assert len(met.collect()) == 500
        plan = met._jdf.queryExecution().executedPlan().toString()
        assert plan.split("InMemoryTableScan")[0].count("Exchange hashpartitioning") == 1
        edges.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
