-- Outputs claimed by inputs of more than one transaction.
SELECT prev_tx_hash, output_index, COUNT(DISTINCT tx_hash) AS spenders FROM input_refs
WHERE prev_tx_hash <> '0000000000000000000000000000000000000000000000000000000000000000'
GROUP BY prev_tx_hash, output_index
HAVING COUNT(DISTINCT tx_hash) >= 2
