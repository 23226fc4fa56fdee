-- Station ids and coordinates from station lines of first deliveries.
WITH sl AS (
  SELECT file_name, line_no, received_at,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ';') AS f
  FROM landing_lines WHERE file_name LIKE 'stations\_%' ESCAPE '\' AND (file_name, received_at) IN (SELECT file_name, min(received_at) FROM landing_lines GROUP BY file_name)
), ok AS (
  SELECT file_name, line_no, received_at, f[1] AS station, CAST(f[4] AS DOUBLE) AS lat, CAST(f[5] AS DOUBLE) AS lon
  FROM sl
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
)
SELECT * FROM ok
