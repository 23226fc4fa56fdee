-- One row per catalogued station with its agreed position or a conflict mark.
SELECT station,
       CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lat) END AS lat,
       CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lon) END AS lon,
       count(*) AS n_rows, count(DISTINCT (lat, lon)) AS n_positions,
       CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN 'ok' ELSE 'conflict' END AS status
FROM station_catalog GROUP BY station
