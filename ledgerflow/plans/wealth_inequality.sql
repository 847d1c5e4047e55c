-- Holders, Gini coefficient and share of the richest percent per day of the balance history.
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
          FROM ev GROUP BY address, day),
history AS (
  SELECT address, day, received, spent,
         CAST(SUM(received - spent) OVER (PARTITION BY address ORDER BY day
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
  FROM daily
),
days AS (SELECT DISTINCT day FROM history),
holding AS (
  SELECT d.day, h.address, arg_max(h.balance, h.day) AS b
  FROM days d JOIN history h ON h.day <= d.day
  GROUP BY d.day, h.address HAVING arg_max(h.balance, h.day) > 0
),
ranked AS (SELECT day, b, row_number() OVER (PARTITION BY day ORDER BY b) AS i, COUNT(*) OVER (PARTITION BY day) AS n FROM holding),
per_day AS (
  SELECT day, COUNT(*) AS n, SUM(b) AS total, SUM(i::HUGEINT * b) AS weighted,
         SUM(CASE WHEN i > n - ceil(n / 100.0) THEN b ELSE 0 END) AS top
  FROM ranked GROUP BY day
)
SELECT d.day, COALESCE(n, 0) AS holders, CAST(COALESCE(total, 0) AS BIGINT) AS total,
       2 * weighted::DOUBLE / (n::DOUBLE * total::DOUBLE) - (n + 1)::DOUBLE / n AS gini, top::DOUBLE / total::DOUBLE AS top_share
FROM days d LEFT JOIN per_day p ON p.day = d.day
