-- Valid lines of exported outputs part files as typed rows.
WITH l AS (
  SELECT regexp_replace(line, '\r$', '') AS line FROM export_lines WHERE contains(path, '/csv/outputs/')
),
f AS (SELECT string_split(line, ',') AS p FROM l WHERE NOT regexp_full_match(line, '\s*'))
SELECT trim(p[1], ' ') AS tx_hash, CAST(trim(p[2], ' ') AS BIGINT) AS output_index,
       CAST(trim(p[3], ' ') AS BIGINT) AS output_value, NULLIF(trim(p[4], ' '), '') AS output_address
FROM f
WHERE len(p) = 4
  AND regexp_full_match(trim(p[1], ' '), '[0-9a-f]{64}')
  AND regexp_full_match(trim(p[2], ' '), '[0-9]+') AND TRY_CAST(trim(p[2], ' ') AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(p[3], ' '), '[0-9]+') AND TRY_CAST(trim(p[3], ' ') AS BIGINT) IS NOT NULL
