-- Rows stored per table and UTC date.
WITH born AS (SELECT tx_hash, MIN(timestamp) AS t FROM ledger_transactions GROUP BY tx_hash)
SELECT 'transactions' AS table_name, CAST(timezone('UTC', timestamp) AS DATE) AS day, COUNT(*) AS rows
FROM ledger_transactions GROUP BY 2
UNION ALL
SELECT 'inputs_mapping', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM input_refs GROUP BY 2
UNION ALL
SELECT 'outputs', CAST(timezone('UTC', b.t) AS DATE), COUNT(*)
FROM ledger_outputs o LEFT JOIN born b ON b.tx_hash = o.tx_hash GROUP BY 2
