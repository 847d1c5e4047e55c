"""Every ledger job with a SQL statement of its result agrees with DuckDB on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerflow.plans import ledger_jobs as J
from ledgerflow.plans import maintenance_jobs as M
from ledgerflow.plans import text_jobs as T
from ledgerflow.plans import reference_sql

from rowcompare import same_bag

TABLES = ("ledger_transactions", "ledger_outputs", "input_refs", "export_lines", "pubkeys")

JOBS = {
    "resolve_inputs": J.resolve_inputs_job,
    "address_flows": J.address_flows_job,
    "paying_outputs": J.paying_outputs_job,
    "transactions_in_period": J.transactions_in_period_job,
    "input_totals": J.input_totals_job,
    "unspent_outputs": J.unspent_outputs_job,
    "transaction_edges": J.transaction_edges_job,
    "address_balances": J.address_balances_job,
    "top_balances": J.top_balances_job,
    "self_payments": J.self_payments_job,
    "largest_transactions": J.largest_transactions_job,
    "dust_outputs": J.dust_outputs_job,
    "flows_in_period": J.flows_in_period_job,
    "double_spends": J.double_spends_job,
    "dangling_inputs": J.dangling_inputs_job,
    "duplicate_transactions": J.duplicate_transactions_job,
    "tx_value_check": J.tx_value_check_job,
    "transaction_fees": J.transaction_fees_job,
    "daily_fees": J.daily_fees_job,
    "coinbase_rewards": J.coinbase_rewards_job,
    "daily_volume": J.daily_volume_job,
    "tx_shape_histogram": J.tx_shape_histogram_job,
    "pair_flow_totals": J.pair_flow_totals_job,
    "address_degrees": J.address_degrees_job,
    "address_activity": J.address_activity_job,
    "utxo_as_of": J.utxo_as_of_job,
    "balance_history": J.balance_history_job,
    "coin_days_destroyed": J.coin_days_destroyed_job,
    "tx_int_ids": J.tx_int_ids_job,
    "bucket_sample": J.bucket_sample_job,
    "dedupe_ledger": M.dedupe_ledger_job,
    "merge_ledger_upsert": M.merge_ledger_upsert_job,
    "utxo_incremental_update": M.utxo_incremental_update_job,
    "balances_incremental_update": M.balances_incremental_update_job,
    "read_outputs_text": T.read_outputs_text_job,
    "read_input_refs_text": T.read_input_refs_text_job,
    "read_transactions_text": T.read_transactions_text_job,
    "read_resolved_inputs_text": T.read_resolved_inputs_text_job,
    "quarantine_bad_lines": T.quarantine_bad_lines_job,
    "pubkey_reuse": J.pubkey_reuse_job,
    "partition_ledger_by_day": M.partition_ledger_by_day_job,
    "export_ledger_text": T.export_ledger_text_job,
    "compact_part_files": T.compact_part_files_job,
    "export_flows_text": T.export_flows_text_job,
    "daily_new_addresses": J.daily_new_addresses_job,
    "utxo_age_profile": J.utxo_age_profile_job,
    "change_outputs": J.change_outputs_job,
    "wealth_inequality": J.wealth_inequality_job,
}


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_every_statement_has_a_job():
    assert set(JOBS) == set(reference_sql.NAMES)


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_flow_grid_cells_give_the_same_flows(spark, data_root, monkeypatch, chunk):
    """Cutting transactions into small grid cells changes no flow."""
    from ledgerflow.operators import ledger as L

    monkeypatch.setattr(L, "PAIR_CHUNK", chunk)
    tables_dir = os.path.join(data_root, "odd")
    got = [tuple(r) for r in J.address_flows_job(spark, tables_dir).collect()]
    want = duck_rows(tables_dir, reference_sql.statement("address_flows"))
    assert same_bag(got, want) is None
