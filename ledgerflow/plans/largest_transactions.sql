-- The hundred transactions moving the most output value.
WITH t AS (SELECT tx_hash, MAX(tx_value) AS tx_value FROM ledger_transactions GROUP BY tx_hash),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY tx_value DESC, tx_hash ASC) AS rank, tx_hash, tx_value FROM t)
SELECT rank, tx_hash, tx_value FROM ranked WHERE rank <= 100
