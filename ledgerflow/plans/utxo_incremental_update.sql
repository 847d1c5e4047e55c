-- The final unspent set: distinct outputs of transactions with a row, referenced by no input.
SELECT DISTINCT o.tx_hash, o.output_index, o.output_value, o.output_address FROM ledger_outputs o
WHERE o.tx_hash IN (SELECT tx_hash FROM ledger_transactions)
  AND NOT EXISTS (SELECT 1 FROM input_refs r WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index)
