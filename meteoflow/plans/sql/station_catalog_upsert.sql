-- Station positions after applying every delivered station line; latest line wins.
WITH sl AS (
  SELECT file_name, line_no, received_at,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ';') AS f
  FROM landing_lines WHERE file_name LIKE 'stations\_%' ESCAPE '\'
), ok AS (
  SELECT file_name, line_no, received_at, f[1] AS station, CAST(f[4] AS DOUBLE) AS lat, CAST(f[5] AS DOUBLE) AS lon
  FROM sl
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
),
latest AS (
  SELECT station, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY received_at DESC, line_no DESC, file_name DESC) AS rn FROM ok
  ) WHERE rn = 1
), cat AS (
  SELECT station, min(lat) AS lat, min(lon) AS lon FROM station_catalog
  GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
)
SELECT station, lat, lon, 'delivered' AS source FROM latest
UNION ALL
SELECT station, lat, lon, 'catalog' AS source FROM cat WHERE station NOT IN (SELECT station FROM latest)
