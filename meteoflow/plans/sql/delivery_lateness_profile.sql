-- Accepted readings of each delivery by the days from their observation to their UTC arrival date.
WITH src AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM landing_lines
  WHERE starts_with(file_name, 'temperature-readings_') OR starts_with(file_name, 'precipitation-readings_')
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
), l AS (
  SELECT file_name, received_at, kind, CASE WHEN reason IS NULL THEN
    date_diff('day', CAST(f[2] AS DATE), CAST(timezone('UTC', received_at) AS DATE)) END AS late FROM p
)
SELECT file_name, received_at, kind, count(late) AS n_readings, count(*) FILTER (late = 0) AS n_0_days,
       count(*) FILTER (late BETWEEN 1 AND 3) AS n_1_to_3_days, count(*) FILTER (late BETWEEN 4 AND 30) AS n_4_to_30_days,
       count(*) FILTER (late > 30) AS n_over_30_days, count(*) FILTER (late < 0) AS n_ahead
FROM l GROUP BY 1, 2, 3
