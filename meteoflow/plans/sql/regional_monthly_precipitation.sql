-- Mean over the region's reporting members of their monthly totals, region Dalsholm, 1960-2014.
WITH m AS (SELECT DISTINCT station FROM region_members WHERE region = 'Dalsholm'),
tot AS (
  SELECT station, year(obs_date) AS year, month(obs_date) AS month,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
    AND station IN (SELECT station FROM m)
  GROUP BY 1, 2, 3
)
SELECT year, month, CAST(sum(CAST(total AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_precip
FROM tot GROUP BY 1, 2
ORDER BY year DESC, month DESC
