-- Every temperature reading with its position on a 365-day year circle.
SELECT station, obs_date, obs_time, value,
       sin(2 * pi() * (dayofyear(obs_date) - 1) / 365.0) AS season_sin,
       cos(2 * pi() * (dayofyear(obs_date) - 1) / 365.0) AS season_cos
FROM temperature_readings
