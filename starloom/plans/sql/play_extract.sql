-- Typed play lines with an artist; repeats kept.
WITH e AS (
  SELECT artist, firstName AS first_name, gender,
         TRY_CAST(trim(itemInSession) AS INTEGER) AS item_in_session, lastName AS last_name,
         TRY_CAST(trim(length) AS FLOAT) AS length, level, location,
         TRY_CAST(trim(sessionId) AS BIGINT) AS session_id, song,
         TRY_CAST(trim(userId) AS BIGINT) AS user_id, source_file, line_no
  FROM play_csv WHERE artist <> '')
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location,
       session_id, song, user_id FROM e
