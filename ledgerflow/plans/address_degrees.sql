-- Distinct payees and payers of each address.
WITH flows AS (
  WITH resolved AS (
    SELECT r.tx_hash, o.output_value AS input_value, o.output_address AS input_address
    FROM input_refs r
    JOIN ledger_outputs o ON r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
  ),
  totals AS (SELECT tx_hash, SUM(input_value) AS sum_in FROM resolved GROUP BY tx_hash)
  SELECT r.input_address AS payer_address, o.output_address AS payee_address,
         CASE WHEN t.sum_in = 0 THEN NULL
              ELSE CAST(CAST(r.input_value AS HUGEINT) * o.output_value AS DOUBLE) / CAST(t.sum_in AS DOUBLE)
         END AS value,
         r.tx_hash
  FROM resolved r
  JOIN totals t ON r.tx_hash = t.tx_hash
  JOIN ledger_outputs o ON o.tx_hash = r.tx_hash AND o.output_value <> 0
),
e AS (SELECT DISTINCT payer_address, payee_address FROM flows
      WHERE payer_address IS NOT NULL AND payee_address IS NOT NULL),
o AS (SELECT payer_address AS address, COUNT(*) AS out_degree FROM e GROUP BY 1),
i AS (SELECT payee_address AS address, COUNT(*) AS in_degree FROM e GROUP BY 1)
SELECT COALESCE(o.address, i.address) AS address, COALESCE(o.out_degree, 0) AS out_degree,
       COALESCE(i.in_degree, 0) AS in_degree
FROM o FULL OUTER JOIN i ON o.address = i.address
