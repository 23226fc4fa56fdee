-- Extreme-value fit by L-moments to the yearly maxima of daily rainfall.
WITH days AS (
    SELECT station, obs_date, sum(CAST(value AS DECIMAL(28, 6)))::DOUBLE AS total FROM precipitation_readings
    WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), maxima AS (
    SELECT station, year(obs_date) AS year, max(total) AS x FROM days GROUP BY ALL HAVING count(DISTINCT month(obs_date)) = 12
), ranked AS (
    SELECT station, x, row_number() OVER (PARTITION BY station ORDER BY x) AS i, count(*) OVER (PARTITION BY station) AS n FROM maxima
), moments AS (
    SELECT station, n, avg(x) AS b0, avg(x * (i - 1) / (n - 1)) AS b1, avg(x * (i - 1) * (i - 2) / ((n - 1) * (n - 2))) AS b2
    FROM ranked WHERE n >= 20 GROUP BY station, n HAVING min(x) < max(x)
), shape AS (
    SELECT *, 2 * b1 - b0 AS l, 2 / (3 + (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)) - ln(2) / ln(3) AS c FROM moments
), fit AS (
    SELECT *, 7.859 * c + 2.9554 * c * c AS k, gamma(1 + 7.859 * c + 2.9554 * c * c) AS g FROM shape
), scaled AS (
    SELECT *, l * k / ((1 - pow(2, -k)) * g) AS a FROM fit
)
SELECT station, n AS n_years,
       b0 - a * (1 - g) / k + a * (1 - pow(-ln(1 - 1 / 10.0::DOUBLE), k)) / k AS level_10,
       b0 - a * (1 - g) / k + a * (1 - pow(-ln(1 - 1 / 50.0::DOUBLE), k)) / k AS level_50,
       b0 - a * (1 - g) / k + a * (1 - pow(-ln(1 - 1 / 100.0::DOUBLE), k)) / k AS level_100
FROM scaled
