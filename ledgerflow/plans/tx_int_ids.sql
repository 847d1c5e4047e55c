-- Transaction hash read as a 256-bit big-endian hex number, modulo 2147483647.
SELECT tx_hash,
       list_reduce(list_transform(string_split(tx_hash, ''), lambda c: CAST(('0x' || c) AS BIGINT)),
                   lambda acc, x: (acc * 16 + x) % 2147483647) AS int_id
FROM ledger_transactions
