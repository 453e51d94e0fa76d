-- Songplays (every play, each exact match) whose non-null key has no dimension row.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), m AS (
  SELECT title, artist_name, duration, song_id, min(artist_id) AS artist_id
  FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration, song_id
), f AS (
  SELECT m.song_id, m.artist_id, p.userId AS user_id
  FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
), v AS (
  SELECT 'song_id' AS c, count(*) FILTER (WHERE song_id IS NOT NULL AND song_id <> ''
           AND song_id NOT IN (SELECT song_id FROM song_records WHERE song_id IS NOT NULL)) AS n FROM f
  UNION ALL
  SELECT 'artist_id', count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id <> ''
           AND artist_id NOT IN (SELECT artist_id FROM song_records WHERE artist_id IS NOT NULL)) FROM f
  UNION ALL
  SELECT 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> ''
           AND user_id NOT IN (SELECT userId FROM play_log WHERE page = 'NextSong' AND userId <> '')) FROM f)
SELECT 'songplays' AS table_name, 'refs:' || c AS check_name, CAST(n AS BIGINT) AS violations,
       n = 0 AS passed
FROM v
