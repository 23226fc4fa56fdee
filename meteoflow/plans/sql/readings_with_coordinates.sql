-- Usable temperature readings of stations with one agreed position, with the position.
WITH pos AS (
  SELECT station, min(lat) AS lat, min(lon) AS lon FROM station_catalog
  GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
)
SELECT r.station, r.obs_date, r.obs_time, r.value, pos.lat, pos.lon
FROM temperature_readings r JOIN pos ON pos.station = r.station
WHERE r.value IS NOT NULL AND NOT isnan(r.value)
