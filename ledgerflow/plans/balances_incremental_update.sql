-- Balances over the final unspent set of the incremental update.
SELECT output_address AS address, CAST(SUM(output_value) AS BIGINT) AS balance FROM (
  SELECT DISTINCT o.tx_hash, o.output_index, o.output_value, o.output_address FROM ledger_outputs o
  WHERE o.tx_hash IN (SELECT tx_hash FROM ledger_transactions)
    AND NOT EXISTS (SELECT 1 FROM input_refs r WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index))
WHERE output_address IS NOT NULL
GROUP BY output_address
