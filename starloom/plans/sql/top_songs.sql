-- The 10 most played song ids; ties by song id; names from the smallest (title, artist_name) row.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), m AS (
  SELECT DISTINCT title, artist_name, duration, song_id FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
), c AS (
  SELECT m.song_id, count(*) AS plays
  FROM p JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
  GROUP BY m.song_id
), top AS (
  SELECT song_id, plays, CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank
  FROM c ORDER BY plays DESC, song_id LIMIT 10
), n AS (
  SELECT song_id, title, artist_name FROM (
    SELECT song_id, title, artist_name,
           row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, artist_name NULLS LAST) AS rn
    FROM song_records WHERE song_id IN (SELECT song_id FROM top))
  WHERE rn = 1)
SELECT top.rank, top.song_id, n.title, n.artist_name, CAST(top.plays AS BIGINT) AS plays
FROM top LEFT JOIN n ON top.song_id = n.song_id
