-- Daily maximum and daily minimum of each station-day as two rows, 1960-2014.
WITH d AS (
  SELECT station, obs_date, max(value) AS hi, min(value) AS lo
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
  GROUP BY 1, 2
)
SELECT year(obs_date) AS year, month(obs_date) AS month, day(obs_date) AS day, station, hi AS temp FROM d
UNION ALL
SELECT year(obs_date) AS year, month(obs_date) AS month, day(obs_date) AS day, station, lo AS temp FROM d
