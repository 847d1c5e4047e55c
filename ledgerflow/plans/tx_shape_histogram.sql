-- Transactions per combination of input and output counts.
SELECT num_inputs, num_outputs, COUNT(*) AS transactions
FROM (SELECT DISTINCT * FROM ledger_transactions) GROUP BY num_inputs, num_outputs
