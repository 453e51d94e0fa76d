-- Song lookup: songs joined to each artist's canonical name (its smallest song id row).
WITH a AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT artist_id, artist_name,
           row_number() OVER (PARTITION BY artist_id ORDER BY song_id, artist_name NULLS LAST) AS rn
    FROM song_records WHERE artist_id IS NOT NULL)
  WHERE rn = 1)
SELECT DISTINCT s.title, a.name AS artist_name, s.duration, s.song_id, s.artist_id
FROM song_records s JOIN a ON s.artist_id = a.artist_id
WHERE s.song_id IS NOT NULL
