-- The 10 artists (as logged) with most play events, with distinct listeners.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'
), c AS (
  SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
  FROM p GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist NULLS LAST) AS INTEGER) AS rank, artist,
       CAST(plays AS BIGINT) AS plays, CAST(listeners AS BIGINT) AS listeners
FROM c ORDER BY plays DESC, artist NULLS LAST LIMIT 10
