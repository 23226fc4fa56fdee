-- Stations whose usable reading equals the year's record high or low, 1950-2014.
WITH r AS (
  SELECT station, year(obs_date) AS year, value
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1950 AND 2014
), rec AS (
  SELECT year, max(value) AS hi, min(value) AS lo FROM r GROUP BY year
)
SELECT DISTINCT r.year, 'max' AS record, r.station, r.value AS temp FROM r JOIN rec ON r.year = rec.year AND r.value = rec.hi
UNION ALL
SELECT DISTINCT r.year, 'min' AS record, r.station, r.value AS temp FROM r JOIN rec ON r.year = rec.year AND r.value = rec.lo
