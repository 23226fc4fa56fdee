-- Regional monthly precipitation of every region, 1960-2014.
WITH m AS (SELECT DISTINCT region, station FROM region_members),
tot AS (
  SELECT station, year(obs_date) AS year, month(obs_date) AS month,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
  GROUP BY 1, 2, 3
)
SELECT m.region, year, month, CAST(sum(CAST(total AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_precip,
       count(*) AS n_stations
FROM tot JOIN m ON m.station = tot.station
GROUP BY 1, 2, 3
