-- Station ids of the readings without any catalog row, with row counts per table.
WITH t AS (SELECT station, count(*) AS n FROM temperature_readings GROUP BY 1),
p AS (SELECT station, count(*) AS n FROM precipitation_readings GROUP BY 1)
SELECT coalesce(t.station, p.station) AS station, coalesce(t.n, 0) AS n_temperature, coalesce(p.n, 0) AS n_precipitation
FROM t FULL OUTER JOIN p ON t.station = p.station
WHERE coalesce(t.station, p.station) NOT IN (SELECT station FROM station_catalog)
