-- One bookkeeping row per delivery: kind, line counts and redelivery flag.
WITH src AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM landing_lines
  WHERE true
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
k AS (
  SELECT file_name, received_at, line, reason, f,
         CASE WHEN starts_with(file_name, 'temperature-readings_') THEN 'temperature'
              WHEN starts_with(file_name, 'precipitation-readings_') THEN 'precipitation'
              WHEN starts_with(file_name, 'stations_') THEN 'stations' ELSE 'unknown' END AS kind
  FROM p
), a AS (
  SELECT *, CASE
      WHEN kind IN ('temperature', 'precipitation') THEN reason IS NULL
      WHEN kind = 'stations' THEN len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
           AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
      ELSE false END AS ok
  FROM k
), g AS (
  SELECT file_name, received_at, kind, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_accepted FROM a GROUP BY 1, 2, 3
)
SELECT file_name, received_at, kind, n_lines, n_accepted, n_lines - n_accepted AS n_rejected,
       received_at > min(received_at) OVER (PARTITION BY file_name) AS redelivery
FROM g
