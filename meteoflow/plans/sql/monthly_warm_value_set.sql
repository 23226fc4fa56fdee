-- The distinct values strictly above 10 per month, 1950-2014.
SELECT DISTINCT year(obs_date) AS year, month(obs_date) AS month, value
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND value > 10.0 AND year(obs_date) BETWEEN 1950 AND 2014
