-- Listeners of the smallest song title of the export.
WITH e AS (
  SELECT artist, firstName AS first_name, gender,
         TRY_CAST(trim(itemInSession) AS INTEGER) AS item_in_session, lastName AS last_name,
         TRY_CAST(trim(length) AS FLOAT) AS length, level, location,
         TRY_CAST(trim(sessionId) AS BIGINT) AS session_id, song,
         TRY_CAST(trim(userId) AS BIGINT) AS user_id, source_file, line_no
  FROM play_csv WHERE artist <> ''),
k AS (SELECT min(song) AS song FROM e)
SELECT user_id, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY song, user_id
                               ORDER BY source_file DESC, line_no DESC) AS rn FROM e)
WHERE rn = 1 AND song = (SELECT song FROM k)
