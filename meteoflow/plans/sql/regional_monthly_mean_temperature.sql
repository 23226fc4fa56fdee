-- Unweighted mean over reporting members of their monthly mean temperatures, 1960-2014.
WITH m AS (SELECT DISTINCT region, station FROM region_members),
mm AS (
  SELECT station, year(obs_date) AS year, month(obs_date) AS month,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS mean_temp
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
  GROUP BY 1, 2, 3
)
SELECT m.region, year, month, avg(mean_temp) AS avg_temp, count(*) AS n_stations
FROM mm JOIN m ON m.station = mm.station
GROUP BY 1, 2, 3
