-- Well-formed precipitation lines of the first delivery of each file as typed readings.
WITH src AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM landing_lines
  WHERE file_name LIKE 'precipitation-readings\_%' ESCAPE '\' AND (file_name, received_at) IN (SELECT file_name, min(received_at) FROM landing_lines GROUP BY file_name)
), sp AS (
  SELECT *, string_split(clean, ';') AS f FROM src
), p AS (
  SELECT file_name, line_no, received_at, line, f,
         CASE
           WHEN length(clean) = 0 THEN 'empty'
           WHEN len(f) <> 5 THEN 'field_count'
           WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'station'
           WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR try_strptime(f[2], '%Y-%m-%d') IS NULL THEN 'date'
           WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time'
           WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'value'
         END AS reason
  FROM sp
)
SELECT f[1] AS station, CAST(f[2] AS DATE) AS obs_date, f[3] AS obs_time, CAST(f[4] AS DOUBLE) AS value,
       f[5] AS quality, file_name, line_no, received_at
FROM p WHERE reason IS NULL
