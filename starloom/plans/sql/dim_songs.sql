-- Songs: one row per song id, smallest (title, artist_id) when repeats differ.
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, artist_id NULLS LAST,
                               year NULLS LAST, duration NULLS LAST) AS rn
  FROM song_records WHERE song_id IS NOT NULL)
WHERE rn = 1
