-- Catalog triples carried by two or more song ids.
SELECT title, artist_name, duration, count(DISTINCT song_id) AS song_ids,
       min(song_id) AS first_song_id, max(song_id) AS last_song_id
FROM song_records WHERE song_id IS NOT NULL
GROUP BY title, artist_name, duration
HAVING count(DISTINCT song_id) >= 2
