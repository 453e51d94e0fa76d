-- The raw log in typed snake_case staging columns, repeats kept.
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       sessionId AS session_id, song, status, ts, userAgent AS user_agent, userId AS user_id
FROM play_log
