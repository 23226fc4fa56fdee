-- Reports after which a station stays silent for more than 168 hours, with the first later arrival beyond them.
WITH src AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM landing_lines
  WHERE (starts_with(file_name, 'temperature-readings_') OR starts_with(file_name, 'precipitation-readings_')) AND (file_name, received_at) IN (SELECT file_name, min(received_at) FROM landing_lines GROUP BY file_name)
), sp AS (
  SELECT *, string_split(clean, ';') AS f FROM src
), p AS (
  SELECT file_name, line_no, received_at, line, f,
         CASE WHEN starts_with(file_name, 'temperature-readings_') THEN 'temperature' ELSE 'precipitation' END AS kind,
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
), a AS (
  SELECT kind, f[1] AS station, CAST(f[2] AS DATE) AS obs_date, f[3] AS obs_time, CAST(f[4] AS DOUBLE) AS value,
         f[5] AS quality, file_name, line_no, received_at
  FROM p WHERE reason IS NULL
),
l AS (
  SELECT file_name, line_no, received_at, kind, station, obs_date, obs_time, value,
         CAST(date_diff('day', obs_date, CAST(timezone('UTC', received_at) AS DATE)) AS BIGINT) AS days_late
  FROM a
), reports AS (
  SELECT DISTINCT station, received_at FROM l WHERE days_late <= 3
), gaps AS (
  SELECT *, lead(received_at) OVER (PARTITION BY station ORDER BY received_at) AS next FROM reports
), times AS (
  SELECT DISTINCT received_at AS t FROM landing_lines
)
SELECT station, received_at AS last_received_at, min(t) AS alert_at
FROM gaps JOIN times ON t > received_at + INTERVAL 168 HOURS
WHERE next IS NULL OR next > received_at + INTERVAL 168 HOURS
GROUP BY station, received_at
