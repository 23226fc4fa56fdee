-- Each listed (region, station) with repeats, catalog status, reading presence and other regions.
WITH l AS (SELECT region, station, count(*) AS n_listed FROM region_members GROUP BY 1, 2),
c AS (SELECT station, CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN 'ok' ELSE 'conflict' END AS status
      FROM station_catalog GROUP BY 1),
r AS (SELECT station, count(DISTINCT region) AS n FROM region_members GROUP BY 1)
SELECT l.region, l.station, l.n_listed, coalesce(c.status, 'missing') AS catalog,
       l.station IN (SELECT station FROM temperature_readings) AS has_temperature,
       l.station IN (SELECT station FROM precipitation_readings) AS has_precipitation,
       r.n - 1 AS other_regions
FROM l JOIN r ON r.station = l.station LEFT JOIN c ON c.station = l.station
