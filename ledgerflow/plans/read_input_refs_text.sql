-- Valid lines of exported input-reference part files as typed rows.
WITH l AS (
  SELECT regexp_replace(line, '\r$', '') AS line FROM export_lines WHERE contains(path, '/csv/inputs_mapping/')
),
f AS (SELECT string_split(line, ',') AS p FROM l WHERE NOT regexp_full_match(line, '\s*'))
SELECT trim(p[1], ' ') AS tx_hash, CAST(trim(p[2], ' ') AS BIGINT) AS input_index,
       trim(p[3], ' ') AS prev_tx_hash, CAST(trim(p[4], ' ') AS BIGINT) AS output_index,
       timezone('UTC', strptime(trim(p[5], ' '), '%Y-%m-%dT%H:%M:%S')) AS timestamp
FROM f
WHERE len(p) = 5
  AND regexp_full_match(trim(p[1], ' '), '[0-9a-f]{64}')
  AND regexp_full_match(trim(p[2], ' '), '[0-9]+') AND TRY_CAST(trim(p[2], ' ') AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(p[3], ' '), '[0-9a-f]{64}')
  AND regexp_full_match(trim(p[4], ' '), '[0-9]+') AND TRY_CAST(trim(p[4], ' ') AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(p[5], ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(trim(p[5], ' '), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
