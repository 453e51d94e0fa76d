-- Per log file in name order: its events, plays and first-time listeners, and the running sizes of the tables.
WITH e AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log),
f AS (SELECT source_file, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays FROM e GROUP BY ALL),
u AS (SELECT userId, min(source_file) AS source_file FROM e WHERE page = 'NextSong' AND userId != '' GROUP BY userId),
n AS (SELECT source_file, count(*) AS new_users FROM u GROUP BY source_file),
r AS (SELECT source_file, events, plays, coalesce(new_users, 0) AS new_users FROM f LEFT JOIN n USING (source_file))
SELECT source_file, CAST(row_number() OVER w AS INTEGER) AS file_no, events, plays, new_users,
       CAST(sum(plays) OVER w AS BIGINT) AS songplays_total, CAST(sum(new_users) OVER w AS BIGINT) AS users_total
FROM r WINDOW w AS (ORDER BY source_file)
