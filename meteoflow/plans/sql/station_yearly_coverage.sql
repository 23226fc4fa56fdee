-- Usable readings and observed days per station-year of both kinds.
WITH u AS (
  SELECT station, obs_date, 't' AS kind FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
  UNION ALL
  SELECT station, obs_date, 'p' AS kind FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT station, year(obs_date) AS year,
       count(*) FILTER (WHERE kind = 't') AS n_temperature,
       count(*) FILTER (WHERE kind = 'p') AS n_precipitation,
       count(DISTINCT obs_date) FILTER (WHERE kind = 't') AS temperature_days,
       count(DISTINCT obs_date) FILTER (WHERE kind = 'p') AS precipitation_days
FROM u GROUP BY 1, 2
