-- Highest usable temperature of every station-year, 1950-2014.
SELECT year(obs_date) AS year, station, max(value) AS max_temp
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1950 AND 2014
GROUP BY 1, 2
ORDER BY max_temp DESC, year DESC, station DESC
