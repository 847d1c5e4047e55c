-- Daily received, spent and running balance per address.
WITH o AS (SELECT DISTINCT * FROM ledger_outputs WHERE output_address IS NOT NULL),
born AS (SELECT tx_hash, MIN(timestamp) AS t FROM ledger_transactions GROUP BY tx_hash),
spend AS (SELECT prev_tx_hash, output_index, MIN(timestamp) AS t FROM input_refs GROUP BY prev_tx_hash, output_index),
ev AS (
  SELECT o.output_address AS address, CAST(timezone('UTC', b.t) AS DATE) AS day,
         o.output_value AS received, 0 AS spent
  FROM o JOIN born b ON b.tx_hash = o.tx_hash
  UNION ALL
  SELECT o.output_address, CAST(timezone('UTC', s.t) AS DATE), 0, o.output_value
  FROM o JOIN born b ON b.tx_hash = o.tx_hash
  JOIN spend s ON s.prev_tx_hash = o.tx_hash AND s.output_index = o.output_index
),
daily AS (SELECT address, day, CAST(SUM(received) AS BIGINT) AS received, CAST(SUM(spent) AS BIGINT) AS spent
          FROM ev GROUP BY address, day)
SELECT address, day, received, spent,
       CAST(SUM(received - spent) OVER (PARTITION BY address ORDER BY day
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM daily
