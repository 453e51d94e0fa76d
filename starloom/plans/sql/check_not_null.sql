-- Null counts of required columns, all rows counted.
SELECT *, violations = 0 AS passed FROM (
SELECT 'song_records' AS table_name, 'not_null:song_id' AS check_name, CAST(count(*) FILTER (WHERE song_id IS NULL) AS BIGINT) AS violations FROM song_records
UNION ALL SELECT 'song_records' AS table_name, 'not_null:artist_id' AS check_name, CAST(count(*) FILTER (WHERE artist_id IS NULL) AS BIGINT) AS violations FROM song_records
UNION ALL SELECT 'song_records' AS table_name, 'not_null:title' AS check_name, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS violations FROM song_records
UNION ALL SELECT 'play_log' AS table_name, 'not_null:ts' AS check_name, CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS violations FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'not_null:sessionId' AS check_name, CAST(count(*) FILTER (WHERE sessionId IS NULL) AS BIGINT) AS violations FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'not_null:itemInSession' AS check_name, CAST(count(*) FILTER (WHERE itemInSession IS NULL) AS BIGINT) AS violations FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'not_null:page' AS check_name, CAST(count(*) FILTER (WHERE page IS NULL) AS BIGINT) AS violations FROM play_log
UNION ALL SELECT 'price_paid' AS table_name, 'not_null:transaction_unique_identifier' AS check_name, CAST(count(*) FILTER (WHERE transaction_unique_identifier IS NULL) AS BIGINT) AS violations FROM price_paid
UNION ALL SELECT 'price_paid' AS table_name, 'not_null:price' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM price_paid
UNION ALL SELECT 'price_paid' AS table_name, 'not_null:date_of_transfer' AS check_name, CAST(count(*) FILTER (WHERE date_of_transfer IS NULL) AS BIGINT) AS violations FROM price_paid
UNION ALL SELECT 'price_paid' AS table_name, 'not_null:postcode' AS check_name, CAST(count(*) FILTER (WHERE postcode IS NULL) AS BIGINT) AS violations FROM price_paid
UNION ALL SELECT 'postcode_grid' AS table_name, 'not_null:postcode' AS check_name, CAST(count(*) FILTER (WHERE postcode IS NULL) AS BIGINT) AS violations FROM postcode_grid)
