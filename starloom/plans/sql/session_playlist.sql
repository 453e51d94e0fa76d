-- Songs of the smallest (user_id, session_id) of the export, in item order.
WITH e AS (
  SELECT artist, firstName AS first_name, gender,
         TRY_CAST(trim(itemInSession) AS INTEGER) AS item_in_session, lastName AS last_name,
         TRY_CAST(trim(length) AS FLOAT) AS length, level, location,
         TRY_CAST(trim(sessionId) AS BIGINT) AS session_id, song,
         TRY_CAST(trim(userId) AS BIGINT) AS user_id, source_file, line_no
  FROM play_csv WHERE artist <> ''),
k AS (SELECT user_id, session_id FROM e WHERE user_id IS NOT NULL
      ORDER BY user_id, session_id NULLS LAST LIMIT 1)
SELECT item_in_session, artist, song, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
                               ORDER BY source_file DESC, line_no DESC) AS rn FROM e)
WHERE rn = 1 AND user_id = (SELECT user_id FROM k) AND session_id = (SELECT session_id FROM k)
ORDER BY item_in_session
