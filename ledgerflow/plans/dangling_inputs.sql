-- Distinct non-coinbase inputs whose output is not loaded.
SELECT DISTINCT r.tx_hash, r.input_index, r.prev_tx_hash, r.output_index, r.timestamp FROM input_refs r
WHERE r.prev_tx_hash <> '0000000000000000000000000000000000000000000000000000000000000000'
  AND NOT EXISTS (SELECT 1 FROM ledger_outputs o WHERE o.tx_hash = r.prev_tx_hash AND o.output_index = r.output_index)
