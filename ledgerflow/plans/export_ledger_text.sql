-- The three ledger tables as headerless, unquoted CSV lines.
SELECT 'transactions' AS table_name,
       COALESCE(tx_hash, '') || ',' || COALESCE(CAST(tx_value AS VARCHAR), '') || ',' ||
       COALESCE(strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S'), '') || ',' ||
       COALESCE(CAST(num_inputs AS VARCHAR), '') || ',' || COALESCE(CAST(num_outputs AS VARCHAR), '') AS line
FROM ledger_transactions
UNION ALL
SELECT 'outputs',
       COALESCE(tx_hash, '') || ',' || COALESCE(CAST(output_index AS VARCHAR), '') || ',' ||
       COALESCE(CAST(output_value AS VARCHAR), '') || ',' || COALESCE(output_address, '')
FROM ledger_outputs
UNION ALL
SELECT 'inputs_mapping',
       COALESCE(tx_hash, '') || ',' || COALESCE(CAST(input_index AS VARCHAR), '') || ',' ||
       COALESCE(prev_tx_hash, '') || ',' || COALESCE(CAST(output_index AS VARCHAR), '') || ',' ||
       COALESCE(strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S'), '')
FROM input_refs
