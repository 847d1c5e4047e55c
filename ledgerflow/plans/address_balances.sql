-- Unspent value per address.
SELECT o.output_address AS address, SUM(o.output_value) AS balance FROM ledger_outputs o
WHERE o.output_address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM input_refs r WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index)
GROUP BY o.output_address
