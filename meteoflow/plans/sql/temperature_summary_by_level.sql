-- Figures of every level, each counted on its own from the readings.
WITH usable AS (
    SELECT station, year(obs_date) AS year, value FROM temperature_readings
    WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1950 AND 2014
), listed AS (
    SELECT m.region, u.* FROM usable u LEFT JOIN (SELECT DISTINCT region, station FROM region_members) m USING (station)
), rows AS (
    SELECT 'station-year' AS level, region, station, year, station AS id, value FROM listed
    UNION ALL SELECT 'station', region, station, NULL, station, value FROM listed
    UNION ALL SELECT 'region-year', region, NULL, year, station, value FROM listed
    UNION ALL SELECT 'region', region, NULL, NULL, station, value FROM listed
    UNION ALL SELECT 'year', NULL, NULL, year, station, value FROM usable
    UNION ALL SELECT 'all', NULL, NULL, NULL, station, value FROM usable
)
SELECT level, region, station, year, count(DISTINCT id) AS n_stations, count(*) AS n_readings,
       avg(value) AS mean_temp, max(value) AS max_temp, min(value) AS min_temp
FROM rows GROUP BY level, region, station, year
