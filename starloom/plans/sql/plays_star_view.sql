-- Songplays widened with the user's latest names, the song title, canonical artist name and time.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), m AS (
  SELECT title, artist_name, duration, song_id, min(artist_id) AS artist_id
  FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration, song_id
), u AS (
  SELECT userId, firstName, lastName FROM (
    SELECT userId, firstName, lastName,
           row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
    FROM play_log WHERE page = 'NextSong' AND userId <> '') WHERE rn = 1
), a AS (
  SELECT artist_id, artist_name FROM (
    SELECT artist_id, artist_name,
           row_number() OVER (PARTITION BY artist_id ORDER BY song_id, artist_name NULLS LAST) AS rn
    FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1)
SELECT make_timestamp(p.ts * 1000) AS start_time, p.sessionId AS session_id,
       p.itemInSession AS item_in_session, p.userId AS user_id, p.level,
       u.firstName AS first_name, u.lastName AS last_name, m.song_id, m.title, m.artist_id,
       a.artist_name, CAST(hour(make_timestamp(p.ts * 1000)) AS INTEGER) AS hour,
       CAST(dayofweek(make_timestamp(p.ts * 1000)) + 1 AS INTEGER) AS weekday
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
LEFT JOIN u ON p.userId = u.userId
LEFT JOIN a ON m.artist_id = a.artist_id
