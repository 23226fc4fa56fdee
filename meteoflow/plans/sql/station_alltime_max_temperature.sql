-- Highest usable temperature ever recorded per station.
SELECT station, max(value) AS max_temp
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1
