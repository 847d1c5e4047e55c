-- Transactions whose value or output count disagrees with their stored outputs.
WITH t AS (SELECT DISTINCT * FROM ledger_transactions),
o AS (SELECT tx_hash, SUM(output_value) AS output_sum, COUNT(*) AS output_count
      FROM (SELECT DISTINCT * FROM ledger_outputs) GROUP BY tx_hash)
SELECT t.tx_hash, t.tx_value, t.num_outputs,
       COALESCE(o.output_sum, 0) AS output_sum, COALESCE(o.output_count, 0) AS output_count
FROM t LEFT JOIN o ON t.tx_hash = o.tx_hash
WHERE t.tx_value IS DISTINCT FROM COALESCE(o.output_sum, 0)
   OR t.num_outputs IS DISTINCT FROM COALESCE(o.output_count, 0)
