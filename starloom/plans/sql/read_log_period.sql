-- Log rows of the oldest month folder of the log files, repeats kept.
WITH m AS (SELECT min(regexp_extract(source_file, '^log_data/\d{4}/\d{2}/', 0)) AS prefix
           FROM play_log WHERE regexp_matches(source_file, '^log_data/\d{4}/\d{2}/'))
SELECT sessionId, itemInSession, ts, page, userId, source_file FROM play_log
WHERE starts_with(source_file, (SELECT prefix FROM m))
