-- Users after each monthly load: every column from the latest play in the files loaded so far.
WITH p AS (SELECT *, replace(substr(source_file, 10, 7), '/', '-') AS month FROM play_log),
m AS (SELECT DISTINCT month AS load_month FROM p),
r AS (SELECT load_month, userId, firstName, lastName, gender, level,
             row_number() OVER (PARTITION BY load_month, userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS place
      FROM m JOIN p ON month <= load_month WHERE page = 'NextSong' AND userId != '')
SELECT load_month, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM r WHERE place = 1
