-- Station-month mean temperature against the station's 1961-1990 mean of the same calendar month.
WITH m AS (
  SELECT station, year(obs_date) AS year, month(obs_date) AS month,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_temp
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2, 3
), b AS (
  SELECT station, month, avg(avg_temp) AS baseline_temp, count(*) AS baseline_years
  FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
)
SELECT m.station, m.year, m.month, m.avg_temp, b.baseline_temp, b.baseline_years, m.avg_temp - b.baseline_temp AS anomaly
FROM m JOIN b ON b.station = m.station AND b.month = m.month
