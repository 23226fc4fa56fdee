-- Yearly highest and lowest member temperature of every region, 1950-2014.
WITH m AS (SELECT DISTINCT region, station FROM region_members)
SELECT m.region, year(obs_date) AS year, max(value) AS max_temp, min(value) AS min_temp,
       count(DISTINCT r.station) AS n_stations
FROM temperature_readings r JOIN m ON m.station = r.station
WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1950 AND 2014
GROUP BY 1, 2
