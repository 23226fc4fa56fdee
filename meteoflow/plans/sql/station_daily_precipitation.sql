-- Exact daily precipitation total and reading count per station-day.
SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip, count(*) AS n_readings
FROM precipitation_readings
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2
