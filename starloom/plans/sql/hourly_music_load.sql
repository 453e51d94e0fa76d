-- Songplays of the oldest month folder after the monthly load.
WITH pm AS (SELECT min(regexp_extract(source_file, '^log_data/\d{4}/\d{2}/', 0)) AS prefix
            FROM play_log WHERE regexp_matches(source_file, '^log_data/\d{4}/\d{2}/')),
p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log
  WHERE page = 'NextSong' AND starts_with(source_file, (SELECT prefix FROM pm))
), m AS (
  SELECT DISTINCT title, artist_name, round(duration) AS d, song_id, artist_id
  FROM (SELECT title, artist_name, duration, song_id, min(artist_id) AS artist_id
        FROM song_records
        WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
        GROUP BY title, artist_name, duration, song_id)
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
       m.song_id, m.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND round(p.length) = m.d
