-- Every header field of every export file and its name with all double quotes removed.
WITH h AS (
  SELECT file_name, string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM delimited_lines WHERE line_no = 1
)
SELECT file_name, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS raw_name,
       replace(unnest(f), '"', '') AS clean_name
FROM h
