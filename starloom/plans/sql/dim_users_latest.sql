-- Users: each user's row at their latest play.
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM play_log WHERE page = 'NextSong' AND userId <> '')
WHERE rn = 1
