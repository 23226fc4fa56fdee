-- Highest and lowest usable temperature of each station-day.
SELECT station, obs_date, max(value) AS max_temp, min(value) AS min_temp
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2
