"""Pairs of addresses with shared payees, against a comparison of all pairs."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from ledgerflow.plans import ledger_jobs as J


def all_pairs(flows, cluster_of, likeness=0.5):
    payees = defaultdict(set)
    for payer, payee in flows:
        if payer is not None and payee is not None and payer != payee:
            payees[payer].add(payee)
    sets = {a: s for a, s in payees.items() if len(s) >= 3}
    found = {}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        alike = shared / len(sets[a] | sets[b])
        if alike >= likeness and cluster_of[a] != cluster_of[b]:
            found[a, b] = (shared, alike)
    return found


def as_found(df):
    rows = df.collect()
    found = {(r.address_a, r.address_b): (r.shared, r.likeness) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_ledger(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    flows = [tuple(r) for r in J.address_flows_job(spark, tables_dir).select("payer_address", "payee_address").collect()]
    cluster_of = {r.address: r.cluster_id for r in J.address_clusters_job(spark, tables_dir).collect()}
    assert as_found(J.shared_payees_job(spark, tables_dir)) == all_pairs(flows, cluster_of)
