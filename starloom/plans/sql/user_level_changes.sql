-- Periods at one subscription level per user, from consecutive plays.
WITH p AS (
  SELECT userId, ts, sessionId, itemInSession, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
), s AS (
  SELECT userId, level, ts, sessionId, itemInSession FROM p WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER w * 1000) AS valid_to,
       lead(ts) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)
