-- Multiplied-kernel forecast per target, date kernel 1, by direct pairing.
WITH pos AS (
  SELECT station, min(lat) AS lat, min(lon) AS lon FROM station_catalog
  GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
),
h AS (
  SELECT r.station, r.obs_date, r.obs_time, r.value, pos.lat, pos.lon
  FROM temperature_readings r JOIN pos ON pos.station = r.station
  WHERE r.value IS NOT NULL AND NOT isnan(r.value)
),
w AS (
  SELECT t.target_id, h.value, exp(-pow((2 * 6367 * asin(least(1, sqrt(pow(sin(radians(t.target_lat - h.lat) / 2), 2) + cos(radians(h.lat)) * cos(radians(t.target_lat)) * pow(sin(radians(t.target_lon - h.lon) / 2), 2))))) / 500, 2)) AS kd,
         1.0 AS kdt,
         exp(-pow(2 * abs(sin(pi() * ((CAST(substr(h.obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(h.obs_time, 4, 2) AS INTEGER) * 60 + CAST(substr(h.obs_time, 7, 2) AS INTEGER)) - (CAST(substr(t.target_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(t.target_time, 4, 2) AS INTEGER) * 60 + CAST(substr(t.target_time, 7, 2) AS INTEGER))) / 86400.0)) / 5, 2)) AS kt
  FROM forecast_targets t JOIN h ON h.obs_date <= t.target_date
)
SELECT t.target_id, t.target_lat, t.target_lon, t.target_date, t.target_time,
       CASE WHEN sum(kd * kdt * kt) = 0 THEN NULL ELSE sum(kd * kdt * kt * value) / sum(kd * kdt * kt) END AS predicted_temp
FROM forecast_targets t LEFT JOIN w ON w.target_id = t.target_id
GROUP BY t.target_id, t.target_lat, t.target_lon, t.target_date, t.target_time
