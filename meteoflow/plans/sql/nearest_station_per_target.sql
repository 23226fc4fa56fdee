-- Closest station with one agreed position to each target place; ties to the smallest id.
WITH pos AS (
  SELECT station, min(lat) AS lat, min(lon) AS lon FROM station_catalog
  GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
),
p AS (SELECT DISTINCT target_lat, target_lon FROM forecast_targets),
d AS (SELECT h.station, t.target_lat, t.target_lon, 2 * 6367 * asin(least(1, sqrt(pow(sin(radians(t.target_lat - h.lat) / 2), 2) + cos(radians(h.lat)) * cos(radians(t.target_lat)) * pow(sin(radians(t.target_lon - h.lon) / 2), 2)))) AS d_km FROM pos h CROSS JOIN p t)
SELECT target_lat, target_lon, arg_min(station, (d_km, station)) AS station, min(d_km) AS d_km
FROM d GROUP BY 1, 2
