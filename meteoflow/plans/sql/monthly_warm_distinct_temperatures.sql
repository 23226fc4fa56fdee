-- Distinct values strictly above 10 per month, 1950-2014.
SELECT year(obs_date) AS year, month(obs_date) AS month, count(DISTINCT value) AS n_distinct
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND value > 10.0 AND year(obs_date) BETWEEN 1950 AND 2014
GROUP BY 1, 2
ORDER BY n_distinct DESC, year DESC, month DESC
