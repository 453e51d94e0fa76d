-- Artists: one row per artist id from its row with the smallest song id.
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, artist_name NULLS LAST,
                               artist_location NULLS LAST, artist_latitude NULLS LAST,
                               artist_longitude NULLS LAST) AS rn
  FROM song_records WHERE artist_id IS NOT NULL)
WHERE rn = 1
