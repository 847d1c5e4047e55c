-- Outputs existing and unspent at 2013-10-27T00:00:00 UTC.
WITH o AS (SELECT DISTINCT * FROM ledger_outputs),
born AS (SELECT tx_hash, MIN(timestamp) AS t FROM ledger_transactions GROUP BY tx_hash)
SELECT o.tx_hash, o.output_index, o.output_value, o.output_address
FROM o JOIN born b ON b.tx_hash = o.tx_hash
WHERE b.t <= TIMESTAMPTZ '2013-10-27 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM input_refs r
                  WHERE r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
                    AND r.timestamp <= TIMESTAMPTZ '2013-10-27 00:00:00+00')
