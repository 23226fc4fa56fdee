-- Daily totals of the latest on-time delivered precipitation reading per slot.
WITH src AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM landing_lines
  WHERE starts_with(file_name, 'precipitation-readings_')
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
ontime AS (
  SELECT * FROM a WHERE date_diff('day', obs_date, CAST(timezone('UTC', received_at) AS DATE)) <= 3
), w AS (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time
                               ORDER BY received_at DESC, line_no DESC, file_name DESC) AS rn
  FROM ontime
)
SELECT station, obs_date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS daily_precip, count(*) AS n_slots
FROM w WHERE rn = 1 GROUP BY 1, 2
