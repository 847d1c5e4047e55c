-- Unspent outputs and value by whole days rested at the latest block time.
WITH born AS (SELECT tx_hash, MIN(timestamp) AS t FROM ledger_transactions GROUP BY tx_hash),
latest AS (SELECT MAX(timestamp) AS t FROM ledger_transactions),
u AS (
  SELECT DISTINCT o.tx_hash, o.output_index, o.output_value, o.output_address FROM ledger_outputs o
  WHERE o.tx_hash IN (SELECT tx_hash FROM born)
    AND NOT EXISTS (SELECT 1 FROM input_refs r WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index)
)
SELECT CAST(floor((epoch_us((SELECT t FROM latest)) - epoch_us(b.t)) / 86400000000) AS BIGINT) AS age_days,
       COUNT(*) AS outputs, CAST(SUM(u.output_value) AS BIGINT) AS value
FROM u JOIN born b ON b.tx_hash = u.tx_hash
GROUP BY 1
