-- Reading rows whose MD5 of station;date;time starts below 199a: a one-in-ten sample.
SELECT station, obs_date, obs_time, value, quality
FROM temperature_readings
WHERE substr(md5(station || ';' || strftime(obs_date, '%Y-%m-%d') || ';' || obs_time), 1, 4) < '199a'
