-- Outputs of the transactions whose integer id is 7 modulo 100.
SELECT tx_hash, output_index, output_value, output_address FROM ledger_outputs
WHERE list_reduce(list_transform(string_split(tx_hash, ''), lambda c: CAST(('0x' || c) AS BIGINT)),
                  lambda acc, x: (acc * 16 + x) % 2147483647) % 100 = 7
