-- Received, spent, first and last seen per address.
WITH o AS (SELECT DISTINCT * FROM ledger_outputs WHERE output_address IS NOT NULL),
marked AS (
  SELECT o.*, EXISTS (SELECT 1 FROM input_refs r
                      WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index) AS spent
  FROM o
),
seen AS (SELECT tx_hash, MIN(timestamp) AS first_t, MAX(timestamp) AS last_t FROM ledger_transactions GROUP BY tx_hash)
SELECT m.output_address AS address, COUNT(*) AS outputs_received,
       CAST(SUM(m.output_value) AS BIGINT) AS value_received,
       COUNT(*) FILTER (WHERE m.spent) AS outputs_spent,
       CAST(COALESCE(SUM(m.output_value) FILTER (WHERE m.spent), 0) AS BIGINT) AS value_spent,
       MIN(s.first_t) AS first_seen, MAX(s.last_t) AS last_seen
FROM marked m LEFT JOIN seen s ON s.tx_hash = m.tx_hash
GROUP BY m.output_address
