-- The first 5 catalog rows by (song_id, title, artist_id), nulls last.
SELECT * FROM song_records
ORDER BY song_id NULLS LAST, title NULLS LAST, artist_id NULLS LAST, num_songs NULLS LAST,
         artist_name NULLS LAST, artist_location NULLS LAST, artist_latitude NULLS LAST,
         artist_longitude NULLS LAST, duration NULLS LAST, year NULLS LAST
LIMIT 5
