-- Transactions of the UTC day 2013-10-25 (half-open).
SELECT tx_hash, tx_value, timestamp, num_inputs, num_outputs FROM ledger_transactions
WHERE timestamp >= TIMESTAMPTZ '2013-10-25 00:00:00+00' AND timestamp < TIMESTAMPTZ '2013-10-26 00:00:00+00'
