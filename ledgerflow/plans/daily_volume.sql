-- Transactions and output value per UTC day.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, COUNT(DISTINCT tx_hash) AS transactions,
       CAST(SUM(tx_value) AS BIGINT) AS total_value
FROM (SELECT DISTINCT * FROM ledger_transactions) GROUP BY 1
