-- Outputs below the dust limit of 5460 satoshi.
SELECT tx_hash, output_index, output_value, output_address FROM ledger_outputs
WHERE output_value > 0 AND output_value < 5460
