-- Mean over observed days of (daily max + daily min) / 2 per station-month, 1960-2014.
WITH d AS (
  SELECT station, obs_date, max(value) AS hi, min(value) AS lo
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
  GROUP BY 1, 2
)
SELECT year(obs_date) AS year, month(obs_date) AS month, station,
       CAST(sum(CAST(hi AS DECIMAL(18,6)) + CAST(lo AS DECIMAL(18,6))) AS DOUBLE) / (2 * count(*)) AS avg_temp
FROM d
GROUP BY 1, 2, 3
ORDER BY year DESC, month DESC, station DESC
