-- Each user's latest play time and number of play events.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT userId AS user_id, make_timestamp(max(ts) * 1000) AS last_play, CAST(count(*) AS BIGINT) AS plays
FROM p GROUP BY userId
