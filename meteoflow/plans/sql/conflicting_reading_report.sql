-- Slots whose usable values take two or more distinct values.
WITH rows_of_both AS (
  SELECT 'temperature' AS kind, station, obs_date, obs_time, value, quality FROM temperature_readings
  UNION ALL
  SELECT 'precipitation' AS kind, station, obs_date, obs_time, value, quality FROM precipitation_readings
)
SELECT kind, station, obs_date, obs_time, count(*) AS n_rows,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value
FROM rows_of_both GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) >= 2
