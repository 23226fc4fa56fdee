-- Exact monthly precipitation total per station-month.
SELECT station, year(obs_date) AS year, month(obs_date) AS month,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS monthly_precip
FROM precipitation_readings
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2, 3
