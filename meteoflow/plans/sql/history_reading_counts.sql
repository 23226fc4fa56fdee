-- Reading rows dated on or before each distinct target date.
WITH d AS (SELECT DISTINCT target_date FROM forecast_targets)
SELECT d.target_date, (SELECT count(*) FROM temperature_readings r WHERE r.obs_date <= d.target_date) AS n_readings
FROM d
