-- Songplays: matched plays only, whole-second time, ids 0..n-1 by (session, item, song).
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), m AS (
  SELECT title, artist_name, duration, song_id, min(artist_id) AS artist_id
  FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration, song_id
)
SELECT CAST(row_number() OVER (ORDER BY p.sessionId, p.itemInSession, m.song_id) - 1 AS BIGINT) AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
       m.song_id, m.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent
FROM p JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
