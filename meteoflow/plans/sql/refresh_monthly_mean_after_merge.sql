-- Monthly mean temperature, 1960-2014, over the history after merging every delivery.
WITH merged AS (
WITH src AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM landing_lines
  WHERE file_name LIKE 'temperature-readings\_%' ESCAPE '\'
), sp AS (
  SELECT *, string_split(clean, ';') AS f FROM src
), p AS (
  SELECT file_name, line_no, received_at, line, f,
         CASE
           WHEN length(clean) = 0 THEN 'empty'
           WHEN len(f) <> 5 THEN 'field_count'
           WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'station'
           WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR try_strptime(f[2], '%Y-%m-%d') IS NULL THEN 'date'
           WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time'
           WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'value'
         END AS reason
  FROM sp
),
d AS (SELECT f[1] AS station, CAST(f[2] AS DATE) AS obs_date, f[3] AS obs_time, CAST(f[4] AS DOUBLE) AS value,
       f[5] AS quality, file_name, line_no, received_at FROM p WHERE reason IS NULL),
w AS (
  SELECT station, obs_date, obs_time, value, quality FROM (
    SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
                                 ORDER BY received_at DESC, line_no DESC, file_name DESC) AS rn FROM d
  ) WHERE rn = 1
)
SELECT h.station, h.obs_date, h.obs_time, h.value, h.quality FROM temperature_readings h
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.station = h.station AND w.obs_date = h.obs_date AND w.obs_time = h.obs_time)
UNION ALL
SELECT * FROM w

)
SELECT year(obs_date) AS year, month(obs_date) AS month, station,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS avg_temp
FROM merged
WHERE value IS NOT NULL AND NOT isnan(value) AND year(obs_date) BETWEEN 1960 AND 2014
GROUP BY 1, 2, 3
