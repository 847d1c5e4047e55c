-- Resolved input value and count per spending transaction.
SELECT r.tx_hash, SUM(o.output_value) AS sum_in, COUNT(*) AS resolved_inputs
FROM input_refs r
JOIN ledger_outputs o ON r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
GROUP BY r.tx_hash
