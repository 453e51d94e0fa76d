-- Played (song, artist, length) without an exact catalog match, with a near-match flag.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), m AS (
  SELECT DISTINCT title, artist_name, duration FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
), u AS (
  SELECT song, artist, length, count(*) AS plays FROM p
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration)
  GROUP BY song, artist, length)
SELECT song, artist, length, CAST(plays AS BIGINT) AS plays,
       EXISTS (SELECT 1 FROM m
               WHERE lower(trim(m.title, E' \t\r\n')) = lower(trim(u.song, E' \t\r\n'))
                 AND lower(trim(m.artist_name, E' \t\r\n')) = lower(trim(u.artist, E' \t\r\n'))
                 AND abs(m.duration - u.length) <= 0.5) AS near_match
FROM u
