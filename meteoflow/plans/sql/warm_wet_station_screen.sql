-- Stations with all-time max temperature in [25, 30] and largest daily precipitation in [100, 200].
WITH t AS (
  SELECT station, max(value) AS max_temp FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
), d AS (
  SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), p AS (SELECT station, max(daily_precip) AS max_daily_precip FROM d GROUP BY 1)
SELECT t.station, t.max_temp, p.max_daily_precip
FROM t JOIN p ON t.station = p.station
WHERE t.max_temp BETWEEN 25.0 AND 30.0 AND p.max_daily_precip BETWEEN 100.0 AND 200.0
ORDER BY station DESC
