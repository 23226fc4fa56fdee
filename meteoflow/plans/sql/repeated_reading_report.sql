-- Groups of two or more identical readings, with their number of copies.
WITH rows_of_both AS (
  SELECT 'temperature' AS kind, station, obs_date, obs_time, value, quality FROM temperature_readings
  UNION ALL
  SELECT 'precipitation' AS kind, station, obs_date, obs_time, value, quality FROM precipitation_readings
)
SELECT kind, station, obs_date, obs_time, value, quality, count(*) AS n_copies
FROM rows_of_both GROUP BY ALL HAVING count(*) >= 2
