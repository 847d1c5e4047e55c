-- Value claimed by each coinbase transaction.
SELECT DISTINCT t.tx_hash, t.timestamp, t.tx_value AS reward FROM ledger_transactions t
WHERE t.tx_hash IN (SELECT tx_hash FROM input_refs
                    WHERE prev_tx_hash = '0000000000000000000000000000000000000000000000000000000000000000'
                      AND output_index = 4294967295)
