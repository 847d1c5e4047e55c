-- Fees per UTC day over the transactions whose fee is known.
WITH fees AS (
  WITH t AS (SELECT DISTINCT * FROM ledger_transactions),
  o AS (SELECT DISTINCT * FROM ledger_outputs),
  r AS (SELECT DISTINCT * FROM input_refs),
  one_row AS (SELECT tx_hash FROM t GROUP BY tx_hash HAVING COUNT(*) = 1),
  per_outpoint AS (
    SELECT tx_hash, output_index, COUNT(*) AS n, SUM(output_value) AS v FROM o GROUP BY tx_hash, output_index
  ),
  matched AS (
    SELECT r.tx_hash, r.input_index, r.prev_tx_hash, COALESCE(p.n, 0) AS n, p.v
    FROM r LEFT JOIN per_outpoint p ON p.tx_hash = r.prev_tx_hash AND p.output_index = r.output_index
  ),
  per_tx AS (
    SELECT tx_hash, SUM(v) AS in_value,
           BOOL_AND(n = 1) AS all_matched,
           BOOL_OR(prev_tx_hash = '0000000000000000000000000000000000000000000000000000000000000000') AS coinbase,
           COUNT(*) = COUNT(DISTINCT input_index) AS unique_index
    FROM matched GROUP BY tx_hash
  )
  SELECT p.tx_hash, CAST(p.in_value AS BIGINT) AS in_value, t.tx_value AS out_value,
         CAST(p.in_value - t.tx_value AS BIGINT) AS fee, t.timestamp
  FROM per_tx p
  JOIN one_row USING (tx_hash)
  JOIN t ON t.tx_hash = p.tx_hash
  WHERE p.all_matched AND NOT p.coinbase AND p.unique_index
)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, COUNT(*) AS transactions,
       CAST(SUM(fee) AS BIGINT) AS total_fee, MAX(fee) AS max_fee
FROM fees GROUP BY 1
