-- Mean of all usable readings per station-month, 1960-2014.
SELECT year(obs_date) AS year, month(obs_date) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS avg_temp
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
GROUP BY 1, 2, 3
ORDER BY avg_temp DESC, year DESC, month DESC, station DESC
