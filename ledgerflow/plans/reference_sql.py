"""DuckDB statements that state what some ledger jobs return.

Each ``<job>.sql`` file beside this module is a plain SQL statement over the
ledger tables registered as views under their table names.  The test suite
runs them on small tables and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

NAMES = (
    "resolve_inputs", "address_flows", "paying_outputs", "transactions_in_period",
    "input_totals", "unspent_outputs", "transaction_edges", "address_balances",
    "top_balances", "self_payments", "largest_transactions", "dust_outputs",
    "flows_in_period", "double_spends", "dangling_inputs", "duplicate_transactions",
    "tx_value_check", "transaction_fees", "daily_fees", "coinbase_rewards",
    "daily_volume", "tx_shape_histogram", "pair_flow_totals", "address_degrees",
    "address_activity", "utxo_as_of", "balance_history", "coin_days_destroyed",
    "tx_int_ids", "bucket_sample", "dedupe_ledger", "merge_ledger_upsert",
    "utxo_incremental_update", "balances_incremental_update",
    "read_outputs_text", "read_input_refs_text", "read_transactions_text",
    "read_resolved_inputs_text", "quarantine_bad_lines", "pubkey_reuse",
    "partition_ledger_by_day", "export_ledger_text", "compact_part_files",
    "export_flows_text", "daily_new_addresses", "utxo_age_profile", "change_outputs", "wealth_inequality",
)


def statement(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in NAMES}
