-- Pro-rata split of each transaction's non-zero outputs over its resolved inputs.
WITH resolved AS (
  SELECT r.tx_hash, o.output_value AS input_value, o.output_address AS input_address
  FROM input_refs r
  JOIN ledger_outputs o ON r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
),
totals AS (SELECT tx_hash, SUM(input_value) AS sum_in FROM resolved GROUP BY tx_hash)
SELECT r.input_address AS payer_address, o.output_address AS payee_address,
       CASE WHEN t.sum_in = 0 THEN NULL
            ELSE CAST(CAST(r.input_value AS HUGEINT) * o.output_value AS DOUBLE) / CAST(t.sum_in AS DOUBLE)
       END AS value,
       r.tx_hash
FROM resolved r
JOIN totals t ON r.tx_hash = t.tx_hash
JOIN ledger_outputs o ON o.tx_hash = r.tx_hash AND o.output_value <> 0
