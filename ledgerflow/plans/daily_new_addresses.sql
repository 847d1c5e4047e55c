-- Addresses first paid on each UTC day.
WITH born AS (SELECT tx_hash, MIN(timestamp) AS t FROM ledger_transactions GROUP BY tx_hash),
first AS (
  SELECT o.output_address, MIN(b.t) AS t FROM ledger_outputs o JOIN born b ON b.tx_hash = o.tx_hash
  WHERE o.output_address IS NOT NULL GROUP BY o.output_address
)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, COUNT(*) AS new_addresses FROM first GROUP BY 1
