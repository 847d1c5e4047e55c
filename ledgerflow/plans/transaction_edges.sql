-- Funding-to-spending transaction edges, one per resolved input.
SELECT r.prev_tx_hash, o.output_value AS value, r.tx_hash, r.timestamp
FROM input_refs r
JOIN ledger_outputs o ON r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
