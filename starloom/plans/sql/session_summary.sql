-- Per session: user of the latest event, start, end, events, plays, distinct songs, seconds.
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log)
SELECT sessionId AS session_id,
       arg_max(userId, (ts, itemInSession)) AS user_id,
       make_timestamp(min(ts) * 1000) AS start_time,
       make_timestamp(max(ts) * 1000) AS end_time,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(a := artist, s := song) END) AS BIGINT) AS distinct_songs,
       sum(CASE WHEN page = 'NextSong' THEN length END) AS listened_seconds
FROM e GROUP BY sessionId
