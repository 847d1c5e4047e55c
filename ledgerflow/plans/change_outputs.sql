-- Distinct outputs paid to an input address of their own transaction.
WITH payers AS (
  SELECT DISTINCT r.tx_hash, o.output_address AS address
  FROM input_refs r JOIN ledger_outputs o ON r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
  WHERE o.output_address IS NOT NULL
)
SELECT DISTINCT o.tx_hash, o.output_index, o.output_value, o.output_address FROM ledger_outputs o
WHERE o.output_address IS NOT NULL
  AND EXISTS (SELECT 1 FROM payers p WHERE p.tx_hash = o.tx_hash AND p.address = o.output_address)
