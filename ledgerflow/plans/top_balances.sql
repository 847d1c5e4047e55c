-- The hundred largest unspent balances.
WITH b AS (
  SELECT o.output_address AS address, SUM(o.output_value) AS balance FROM ledger_outputs o
  WHERE o.output_address IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM input_refs r WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index)
  GROUP BY o.output_address
),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY balance DESC, address COLLATE "binary" ASC) AS rank, address, balance FROM b)
SELECT rank, address, balance FROM ranked WHERE rank <= 100
