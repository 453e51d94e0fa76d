-- Row counts of the extract and the three keyed tables.
WITH e AS (
  SELECT artist, firstName AS first_name, gender,
         TRY_CAST(trim(itemInSession) AS INTEGER) AS item_in_session, lastName AS last_name,
         TRY_CAST(trim(length) AS FLOAT) AS length, level, location,
         TRY_CAST(trim(sessionId) AS BIGINT) AS session_id, song,
         TRY_CAST(trim(userId) AS BIGINT) AS user_id, source_file, line_no
  FROM play_csv WHERE artist <> '')
SELECT 'play_extract' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM e
UNION ALL SELECT 'plays_by_session_item', count(*) FROM (SELECT DISTINCT session_id, item_in_session FROM e)
UNION ALL SELECT 'plays_by_user_session', count(*) FROM (SELECT DISTINCT user_id, session_id, item_in_session FROM e)
UNION ALL SELECT 'users_by_song', count(*) FROM (SELECT DISTINCT song, user_id FROM e)
