-- Transactions stored more than once: copies and distinct variants.
WITH c AS (SELECT tx_hash, COUNT(*) AS copies FROM ledger_transactions GROUP BY tx_hash HAVING COUNT(*) > 1),
v AS (SELECT tx_hash, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM ledger_transactions) GROUP BY tx_hash)
SELECT c.tx_hash, c.copies, v.variants FROM c JOIN v ON c.tx_hash = v.tx_hash
