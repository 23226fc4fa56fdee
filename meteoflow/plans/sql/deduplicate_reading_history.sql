-- Both histories with each group of identical rows collapsed to one.
WITH rows_of_both AS (
  SELECT 'temperature' AS kind, station, obs_date, obs_time, value, quality FROM temperature_readings
  UNION ALL
  SELECT 'precipitation' AS kind, station, obs_date, obs_time, value, quality FROM precipitation_readings
)
SELECT DISTINCT kind, station, obs_date, obs_time, value, quality FROM rows_of_both
