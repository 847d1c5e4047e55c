-- Each input with the value and address of the output it spends (inner join, bags multiply).
SELECT r.tx_hash, r.input_index, o.output_value AS input_value, o.output_address AS input_address
FROM input_refs r
JOIN ledger_outputs o ON r.prev_tx_hash = o.tx_hash AND r.output_index = o.output_index
