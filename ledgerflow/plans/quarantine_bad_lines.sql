-- Non-blank exported lines that fail the schema of their file kind.
WITH l AS (
  SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS clean,
         CASE WHEN contains(path, '/csv/outputs/') THEN 'outputs'
              WHEN contains(path, '/csv/inputs_mapping/') THEN 'inputs_mapping'
              WHEN contains(path, '/csv/transactions/') THEN 'transactions'
              WHEN ends_with(path, '/csv/inputs.csv') THEN 'inputs' END AS kind
  FROM export_lines
),
f AS (
  SELECT path, line_no, line, kind, list_transform(string_split(clean, ','), lambda x: trim(x, ' ')) AS p
  FROM l WHERE kind IS NOT NULL AND NOT regexp_full_match(clean, '\s*')
),
checked AS (
  SELECT path, line_no, line,
         CASE kind
           WHEN 'outputs' THEN len(p) = 4 AND regexp_full_match(p[1], '[0-9a-f]{64}')
                AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
           WHEN 'inputs' THEN len(p) = 4 AND regexp_full_match(p[1], '[0-9a-f]{64}')
                AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
           WHEN 'inputs_mapping' THEN len(p) = 5 AND regexp_full_match(p[1], '[0-9a-f]{64}')
                AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(p[3], '[0-9a-f]{64}')
                AND regexp_full_match(p[4], '[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
                AND regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(p[5], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           WHEN 'transactions' THEN len(p) = 5 AND regexp_full_match(p[1], '[0-9a-f]{64}')
                AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(p[3], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                AND regexp_full_match(p[4], '[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
                AND regexp_full_match(p[5], '[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
         END AS ok
  FROM f
)
SELECT path, line_no, line FROM checked WHERE NOT COALESCE(ok, FALSE)
