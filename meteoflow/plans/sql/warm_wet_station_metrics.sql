-- All-time maximum temperature and largest daily precipitation per station, missing sides NULL.
WITH t AS (
  SELECT station, max(value) AS max_temp FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
), d AS (
  SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), p AS (SELECT station, max(daily_precip) AS max_daily_precip FROM d GROUP BY 1)
SELECT coalesce(t.station, p.station) AS station, t.max_temp, p.max_daily_precip
FROM t FULL OUTER JOIN p ON t.station = p.station
ORDER BY station DESC
