-- Lenient reading of raw temperature lines: numbers in the date and value fields, texts as delivered.
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ';') AS f
    FROM landing_lines WHERE starts_with(file_name, 'temperature-readings_')
), parts AS (
    SELECT f, string_split(f[2], '-') AS d, trim(f[4]) AS v FROM fields WHERE len(f) >= 5
)
SELECT f[1] AS station, TRY_CAST(d[1] AS BIGINT) AS year, TRY_CAST(d[2] AS BIGINT) AS month, TRY_CAST(d[3] AS BIGINT) AS day,
       f[3] AS time, TRY_CAST(v AS DOUBLE) AS value, f[5] AS quality
FROM parts
WHERE regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]')
  AND regexp_full_match(d[1], '[0-9]{1,9}') AND regexp_full_match(d[2], '[0-9]{1,9}') AND regexp_full_match(d[3], '[0-9]{1,9}')
