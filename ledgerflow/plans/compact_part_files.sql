-- Non-blank lines of each folder's part files, numbered in path and line order.
WITH parts AS (
  SELECT regexp_replace(path, '/[^/]*$', '') AS folder, path, line_no, line FROM export_lines
  WHERE starts_with(regexp_extract(path, '[^/]*$'), 'part-') AND NOT regexp_full_match(line, '\s*')
)
SELECT folder, ROW_NUMBER() OVER (PARTITION BY folder ORDER BY path, line_no) AS merged_line_no, line
FROM parts
