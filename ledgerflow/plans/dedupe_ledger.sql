-- Distinct rows of the outputs table.
SELECT DISTINCT tx_hash, output_index, output_value, output_address FROM ledger_outputs
