-- Outputs that carry value.
SELECT tx_hash, output_index, output_value, output_address FROM ledger_outputs WHERE output_value <> 0
