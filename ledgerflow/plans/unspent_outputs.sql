-- Outputs no loaded input spends.
SELECT o.tx_hash, o.output_index, o.output_value, o.output_address FROM ledger_outputs o
WHERE NOT EXISTS (SELECT 1 FROM input_refs r WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index)
