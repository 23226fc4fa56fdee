-- Observed days, frost days (daily minimum below 0) and ice days (daily maximum below 0) per station-year.
WITH d AS (
  SELECT station, obs_date, min(value) AS lo, max(value) AS hi
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2
)
SELECT station, year(obs_date) AS year, count(*) AS observed_days,
       count(*) FILTER (WHERE lo < 0) AS frost_days, count(*) FILTER (WHERE hi < 0) AS ice_days
FROM d GROUP BY 1, 2
