-- One profile row per station with a usable reading of either kind.
WITH t AS (
  SELECT station, min(obs_date) AS t_first, max(obs_date) AS t_last, count(*) AS n_temperature,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS mean_temp,
         max(value) AS max_temp, min(value) AS min_temp
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
), d AS (
  SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), p AS (
  SELECT station, min(obs_date) AS p_first, max(obs_date) AS p_last, max(daily_precip) AS max_daily_precip
  FROM d GROUP BY 1
), pos AS (
  SELECT station, CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lat) END AS lat,
         CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lon) END AS lon
  FROM station_catalog GROUP BY 1
)
SELECT coalesce(t.station, p.station) AS station,
       least(t_first, p_first) AS first_date, greatest(t_last, p_last) AS last_date,
       coalesce(n_temperature, 0) AS n_temperature, mean_temp, max_temp, min_temp, max_daily_precip,
       pos.lat, pos.lon
FROM t FULL OUTER JOIN p ON t.station = p.station
LEFT JOIN pos ON pos.station = coalesce(t.station, p.station)
