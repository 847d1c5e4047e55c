"""A seven-transaction ledger with every flow worked out by hand.

Short labels stand in for hashes and addresses; the ledger is made up for the
test.  It covers coinbase inputs, an input funded outside the loaded data, a
zero output, a product of amounts beyond the long range, ties at two decimals,
a zero input total and repeated pairs.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import COINBASE_INDEX, ZERO_HASH
from ledgerflow.functions.timeutil import ts_lit
from ledgerflow.operators import analytics as A
from ledgerflow.operators import ledger as L
from ledgerflow.sinks.writers import flow_lines

UTC = dt.timezone.utc


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


TX = [
    # tx, time, spends [(prev, index)], outputs [(address, value)]
    ("c1", "2013-10-24T23:59:59", [(ZERO_HASH, COINBASE_INDEX)], [("A", 5000000000)]),
    ("c2", "2013-10-24T23:59:59", [(ZERO_HASH, COINBASE_INDEX)], [("B", 5000000000)]),
    ("t1", "2013-10-25T00:00:00", [("c1", 0)], [("C", 3000000000), ("A", 1999990000), ("Z", 0)]),
    ("t2", "2013-10-25T00:00:00", [("c2", 0), ("t1", 0)], [("D", 7999999000), ("E", 1)]),
    ("t3", "2013-10-25T23:59:59", [("t1", 1), ("x9", 0)], [("D", 1500000000), ("D", 1500000000)]),
    ("t4", "2013-10-26T00:00:00", [("t1", 2), ("x9", 1)], [("F", 700), ("Y", 0)]),
    ("t5", "2013-10-26T00:00:00", [("t4", 0), ("t4", 1)], [("G", 600)]),
]


@pytest.fixture(scope="module")
def ledger(spark):
    outs, refs, txs = [], [], []
    for h, ts, spends, outputs in TX:
        for i, (prev, idx) in enumerate(spends):
            refs.append((h, i, prev, idx, t(ts)))
        for j, (addr, v) in enumerate(outputs):
            outs.append((h, j, v, addr))
        txs.append((h, sum(v for _, v in outputs), t(ts), len(spends), len(outputs)))
    o = spark.createDataFrame(outs, "tx_hash string, output_index long, output_value long, output_address string")
    r = spark.createDataFrame(
        refs, "tx_hash string, input_index long, prev_tx_hash string, output_index long, timestamp timestamp")
    x = spark.createDataFrame(
        txs, "tx_hash string, tx_value long, timestamp timestamp, num_inputs long, num_outputs long")
    return o, r, x


def test_counts(ledger):
    o, r, _ = ledger
    assert o.count() == 12
    assert r.count() == 11
    assert L.resolve_inputs(r, o).count() == 7
    assert L.transaction_edges(r, o).count() == 7
    assert L.unspent_outputs(o, r).count() == 5


def test_flow_text_matches_hand_values(ledger):
    o, r, _ = ledger
    flows = L.address_flows(L.resolve_inputs(r, o), o)
    got = sorted(x["line"] for x in flow_lines(flows).collect())
    want = sorted([
        "A,C,3000000000.00,t1", "A,A,1999990000.00,t1",
        "B,D,4999999375.00,t2", "B,E,0.62,t2", "C,D,2999999625.00,t2", "C,E,0.38,t2",
        "A,D,1500000000.00,t3", "A,D,1500000000.00,t3",
        "Z,F,,t4",
        "F,G,600.00,t5", "Y,G,0.00,t5",
    ])
    assert got == want


def test_flows_conserve_outputs(ledger):
    o, r, _ = ledger
    flows = L.address_flows(L.resolve_inputs(r, o), o)
    per_tx = {x["tx_hash"]: x["s"] for x in flows.groupBy("tx_hash").agg(F.sum("value").alias("s")).collect()}
    assert per_tx["t2"] == pytest.approx(7999999001)
    assert per_tx["t5"] == pytest.approx(600)


def test_balances(ledger):
    o, r, _ = ledger
    b = {x["address"]: x["balance"] for x in L.address_balances(L.unspent_outputs(o, r)).collect()}
    assert b == {"D": 10999999000, "E": 1, "G": 600}


def test_period_keeps_one_day_independent_of_zone(ledger):
    _, _, x = ledger
    got = L.in_period(x, ts_lit("2013-10-25T00:00:00"), ts_lit("2013-10-26T00:00:00"))
    assert sorted(v["tx_hash"] for v in got.collect()) == ["t1", "t2", "t3"]


def test_input_totals_and_fees(ledger):
    o, r, x = ledger
    tot = {v["tx_hash"]: (v["sum_in"], v["resolved_inputs"]) for v in L.input_totals(L.resolve_inputs(r, o)).collect()}
    assert tot["t2"] == (8000000000, 2)
    assert "c1" not in tot
    fees = {v["tx_hash"]: v["fee"] for v in A.transaction_fees(x, o, r).collect()}
    # t3 and t4 spend an output that is not loaded; coinbases have no fee.
    assert fees == {"t1": 10000, "t2": 999, "t5": 100}


def test_daily_volume_uses_utc_days(ledger):
    _, _, x = ledger
    got = {str(v["day"]): (v["transactions"], v["total_value"]) for v in A.daily_volume(x).collect()}
    assert got["2013-10-24"] == (2, 10000000000)
    assert got["2013-10-25"][0] == 3
    assert got["2013-10-26"] == (2, 1300)


def test_dangling_and_coinbase(ledger):
    o, r, x = ledger
    d = sorted((v["tx_hash"], v["prev_tx_hash"]) for v in L.dangling_inputs(r, o).collect())
    assert d == [("t3", "x9"), ("t4", "x9")]
    cb = sorted(v["tx_hash"] for v in A.coinbase_rewards(x, r).collect())
    assert cb == ["c1", "c2"]


def test_flow_rows_move_once_to_their_cell(spark, ledger, monkeypatch):
    o, r, _ = ledger
    resolved = L.resolve_inputs(r, o).localCheckpoint()
    plain = sorted(map(str, L.address_flows(resolved, o).collect()))
    monkeypatch.setattr(L, "PAIR_CHUNK", 1)
    assert sorted(map(str, L.address_flows(resolved, o).collect())) == plain
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = L.address_flows(resolved, o)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange for each side's rows, and one for its counts, which both sides look up.
    assert plan.count("Exchange hashpartitioning") == 2 + 2 * 2
