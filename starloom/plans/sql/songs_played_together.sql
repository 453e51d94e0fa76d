-- Pairs of songs that two or more sessions both played, with their lift.
WITH p AS (SELECT DISTINCT sessionId, song, artist FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
s AS (SELECT song, artist, count(*) AS sessions FROM p GROUP BY ALL),
t AS (SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b, count(*) AS sessions_together
      FROM p a JOIN p b ON a.sessionId = b.sessionId AND (a.song < b.song OR (a.song = b.song AND a.artist < b.artist))
      GROUP BY ALL HAVING count(*) >= 2)
SELECT t.*, x.sessions AS sessions_a, y.sessions AS sessions_b,
       sessions_together * (SELECT count(DISTINCT sessionId) FROM p) / (x.sessions * y.sessions) AS lift
FROM t JOIN s x ON x.song = song_a AND x.artist = artist_a JOIN s y ON y.song = song_b AND y.artist = artist_b
