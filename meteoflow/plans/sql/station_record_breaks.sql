-- Normal homogeneity test of each station's yearly means against its five nearest neighbours, every split compared.
WITH places AS (
    SELECT station, min(lat) AS lat, min(lon) AS lon FROM station_catalog GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
), near AS (
    SELECT * FROM (
        SELECT a.station, b.station AS other,
               2 * 6367 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
        FROM places a JOIN places b ON a.station <> b.station)
    WHERE km <= 200
), months AS (
    SELECT station, year(obs_date) AS year, month(obs_date) AS month, avg(value) AS temp FROM temperature_readings
    WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), years AS (
    SELECT station, year, avg(temp) AS temp FROM months SEMI JOIN places USING (station) GROUP BY ALL HAVING count(*) = 12
), anomalies AS (
    SELECT *, temp - avg(temp) OVER (PARTITION BY station) AS anomaly FROM years
), paired AS (
    SELECT a.station, a.year, a.temp, o.anomaly,
           row_number() OVER (PARTITION BY a.station, a.year ORDER BY km, other) AS place
    FROM anomalies a JOIN near n ON n.station = a.station JOIN anomalies o ON o.station = n.other AND o.year = a.year
), q AS (
    SELECT station, year, min(temp) - avg(anomaly) AS q FROM paired WHERE place <= 5 GROUP BY ALL
), z AS (
    SELECT *, (q - avg(q) OVER s) / stddev_samp(q) OVER s AS z, count(*) OVER s AS n, stddev_samp(q) OVER s AS sd
    FROM q WINDOW s AS (PARTITION BY station)
), splits AS (
    SELECT l.station, l.year, l.n, count(*) FILTER (r.year < l.year) AS k,
           avg(r.z) FILTER (r.year < l.year) AS a, avg(r.z) FILTER (r.year >= l.year) AS b,
           avg(r.q) FILTER (r.year >= l.year) - avg(r.q) FILTER (r.year < l.year) AS shift
    FROM z l JOIN z r USING (station) WHERE l.n >= 20 AND l.sd > 0.000001 GROUP BY ALL HAVING k > 0
), tests AS (
    SELECT *, k * a * a + (n - k) * b * b AS test_value FROM splits
)
SELECT station, n AS n_years, year AS break_year, shift, test_value, test_value > 9.15 AS is_break
FROM tests QUALIFY row_number() OVER (PARTITION BY station ORDER BY test_value DESC, year) = 1
