-- Readings over three interquartile ranges beyond the quartiles of their station and calendar month.
WITH q AS (
  SELECT station, month(obs_date) AS month, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), b AS (SELECT station, month, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT t.station, obs_date, obs_time, value, quality, low, high
FROM temperature_readings t JOIN b ON b.station = t.station AND b.month = month(obs_date)
WHERE value IS NOT NULL AND NOT isnan(value) AND (value < low - 0.000001 OR value > high + 0.000001)
