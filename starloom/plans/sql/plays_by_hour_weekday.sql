-- Play events and listeners per (weekday 1 = Sunday, UTC hour).
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong')
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS listeners
FROM p GROUP BY 1, 2
