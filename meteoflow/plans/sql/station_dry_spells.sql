-- Runs of five or more consecutive days with under 1 mm of precipitation.
WITH d AS (
  SELECT station, obs_date FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2 HAVING sum(CAST(value AS DECIMAL(18,6))) < 1
), b AS (
  SELECT *, CASE WHEN lag(obs_date) OVER w = obs_date - 1 THEN 0 ELSE 1 END AS begins
  FROM d WINDOW w AS (PARTITION BY station ORDER BY obs_date)
), r AS (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY obs_date) AS run FROM b)
SELECT station, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS n_days
FROM r GROUP BY station, run HAVING count(*) >= 5
