-- Delivered station positions that differ from the one before them, starting from the catalog's.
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
cat AS (
  SELECT station, min(lat) AS lat, min(lon) AS lon FROM station_catalog
  GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
), every AS (
  SELECT NULL AS file_name, NULL AS line_no, NULL AS received_at, station, lat, lon FROM cat UNION ALL SELECT * FROM ok
), step AS (
  SELECT *, lag(lat) OVER w AS old_lat, lag(lon) OVER w AS old_lon FROM every
  WINDOW w AS (PARTITION BY station ORDER BY received_at NULLS FIRST, line_no, file_name)
)
SELECT station, file_name, line_no, received_at, old_lat, old_lon, lat AS new_lat, lon AS new_lon,
       2 * 6367 * asin(least(1, sqrt(pow(sin(radians(lat - old_lat) / 2), 2) + cos(radians(old_lat)) * cos(radians(lat)) * pow(sin(radians(lon - old_lon) / 2), 2)))) AS moved_km
FROM step WHERE lat <> old_lat OR lon <> old_lon
