-- Per transaction hash, its first row by earliest time, then largest value, inputs and outputs.
SELECT tx_hash, tx_value, timestamp, num_inputs, num_outputs FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tx_hash
                               ORDER BY timestamp ASC, tx_value DESC, num_inputs DESC, num_outputs DESC) AS rn
  FROM ledger_transactions)
WHERE rn = 1
