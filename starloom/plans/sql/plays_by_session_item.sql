-- Latest line per (session_id, item_in_session) in arrival order.
WITH e AS (
  SELECT artist, firstName AS first_name, gender,
         TRY_CAST(trim(itemInSession) AS INTEGER) AS item_in_session, lastName AS last_name,
         TRY_CAST(trim(length) AS FLOAT) AS length, level, location,
         TRY_CAST(trim(sessionId) AS BIGINT) AS session_id, song,
         TRY_CAST(trim(userId) AS BIGINT) AS user_id, source_file, line_no
  FROM play_csv WHERE artist <> '')
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
                               ORDER BY source_file DESC, line_no DESC) AS rn FROM e)
WHERE rn = 1
