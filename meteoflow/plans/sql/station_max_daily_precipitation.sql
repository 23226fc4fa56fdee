-- Largest daily precipitation total per station and its latest date.
WITH d AS (
  SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip
  FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2
), m AS (SELECT station, max(daily_precip) AS max_daily_precip FROM d GROUP BY 1)
SELECT m.station, m.max_daily_precip, max(d.obs_date) AS max_day
FROM m JOIN d ON d.station = m.station AND d.daily_precip = m.max_daily_precip
GROUP BY 1, 2
