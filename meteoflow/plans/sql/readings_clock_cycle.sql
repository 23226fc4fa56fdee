-- Every temperature reading with its position on a 24-hour circle.
SELECT station, obs_date, obs_time, value,
       sin(2 * pi() * (CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60
                       + CAST(substr(obs_time, 7, 2) AS INTEGER)) / 86400.0) AS clock_sin,
       cos(2 * pi() * (CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60
                       + CAST(substr(obs_time, 7, 2) AS INTEGER)) / 86400.0) AS clock_cos
FROM temperature_readings
