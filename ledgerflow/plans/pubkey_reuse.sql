-- Public keys held by two or more distinct ids.
SELECT lower(hex(public_key)) AS public_key_hex, COUNT(DISTINCT key_id) AS ids, MIN(key_id) AS first_key_id
FROM pubkeys WHERE public_key IS NOT NULL AND octet_length(public_key) > 0
GROUP BY public_key HAVING COUNT(DISTINCT key_id) >= 2
