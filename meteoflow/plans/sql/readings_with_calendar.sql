-- Every temperature reading with the calendar parts of its date.
SELECT station, obs_date, obs_time, value, quality,
       year(obs_date) AS year, month(obs_date) AS month, day(obs_date) AS day
FROM temperature_readings
