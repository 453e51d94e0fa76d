-- Songplays: one row per play, smallest matching song id, epoch-ms start, ids 1..n by time.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), m AS (
  SELECT title, artist_name, duration, song_id, artist_id FROM (
    SELECT title, artist_name, duration, song_id, min(artist_id) AS artist_id,
           row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) AS rn
    FROM song_records
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
    GROUP BY title, artist_name, duration, song_id)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS BIGINT) AS songplay_id,
       p.ts AS start_time, p.userId AS user_id, p.level, m.song_id, m.artist_id,
       p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
