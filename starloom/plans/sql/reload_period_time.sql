WITH t AS (SELECT DISTINCT date_trunc('second', make_timestamp(ts * 1000)) AS start_time FROM play_log WHERE page = 'NextSong')
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
       month(start_time)::INT AS month, year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM t
