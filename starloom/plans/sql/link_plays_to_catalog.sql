-- The likeliest catalog song of every played song, by comparing all whose durations lie within half a second.
-- Letters outside ASCII count as one character each: every name is compared as a text of one-byte signs.
WITH p AS (SELECT song, artist, length, count(*) AS plays FROM (
             SELECT DISTINCT sessionId, itemInSession, song, artist, length FROM play_log
             WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL) GROUP BY ALL),
q AS (SELECT *, trim(regexp_replace(lower(song), '\s+', ' ', 'g')) AS a, trim(regexp_replace(lower(artist), '\s+', ' ', 'g')) AS b FROM p),
c AS (SELECT DISTINCT song_id, artist_id, duration, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS a,
             trim(regexp_replace(lower(artist_name), '\s+', ' ', 'g')) AS b FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL),
s AS (SELECT unicode(sign) AS code, sign, chr(CAST(row_number() OVER (ORDER BY unicode(sign)) AS INTEGER)) AS byte FROM (
        SELECT DISTINCT unnest(string_split(a || b, '')) AS sign FROM (SELECT a, b FROM q UNION ALL SELECT a, b FROM c)) WHERE sign <> ''),
m AS (SELECT map(list(sign), list(byte)) AS signs, count(*) AS n FROM s),
x AS (SELECT q.* EXCLUDE (a, b), array_to_string(list_transform(string_split(a, ''), lambda t: signs[t]), '') AS a,
             array_to_string(list_transform(string_split(b, ''), lambda t: signs[t]), '') AS b FROM q, m),
y AS (SELECT c.* EXCLUDE (a, b), array_to_string(list_transform(string_split(a, ''), lambda t: signs[t]), '') AS a,
             array_to_string(list_transform(string_split(b, ''), lambda t: signs[t]), '') AS b FROM c, m),
r AS (SELECT song, artist, length, song_id, artist_id, levenshtein(x.a, y.a) + levenshtein(x.b, y.b) AS edits, abs(duration - length) AS gap
      FROM x JOIN y ON duration BETWEEN length - 1 AND length + 1 AND abs(duration - length) <= 0.5
      WHERE abs(length(x.a) - length(y.a)) <= 2 AND abs(length(x.b) - length(y.b)) <= 2),
f AS (SELECT DISTINCT ON (song, artist, length) * FROM r WHERE edits <= 2
      ORDER BY song, artist, length, edits, gap, song_id NULLS LAST, artist_id NULLS LAST)
SELECT p.song, p.artist, p.length, plays, song_id, artist_id, CAST(edits AS INTEGER) AS edits FROM p LEFT JOIN f USING (song, artist, length)
