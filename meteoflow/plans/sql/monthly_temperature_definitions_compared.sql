-- Midrange and mean monthly temperature per station-month side by side, 1960-2014.
WITH r AS (
  SELECT station, obs_date, value FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
), d AS (
  SELECT station, obs_date, max(value) AS hi, min(value) AS lo FROM r GROUP BY 1, 2
), mid AS (
  SELECT year(obs_date) AS year, month(obs_date) AS month, station,
         CAST(sum(CAST(hi AS DECIMAL(18,6)) + CAST(lo AS DECIMAL(18,6))) AS DOUBLE) / (2 * count(*)) AS midrange_temp,
         count(*) AS n_days
  FROM d GROUP BY 1, 2, 3
), mean AS (
  SELECT year(obs_date) AS year, month(obs_date) AS month, station,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS mean_temp, count(*) AS n_readings
  FROM r GROUP BY 1, 2, 3
)
SELECT mid.year, mid.month, mid.station, midrange_temp, mean_temp, mean_temp - midrange_temp AS difference,
       n_days, n_readings
FROM mid JOIN mean USING (year, month, station)
