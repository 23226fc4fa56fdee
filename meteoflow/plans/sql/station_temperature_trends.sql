-- Least-squares trend of yearly mean temperatures per station, over years with all twelve months.
WITH m AS (
  SELECT station, year(obs_date) AS year, month(obs_date) AS month, avg(value) AS mean
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
), y AS (SELECT station, year, avg(mean) AS mean FROM m GROUP BY 1, 2 HAVING count(*) = 12)
SELECT station, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(mean, year) AS trend_per_decade
FROM y GROUP BY station HAVING count(*) >= 10
