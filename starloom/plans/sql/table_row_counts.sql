-- Row count of every input table.
SELECT 'song_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM song_records
UNION ALL SELECT 'play_log', count(*) FROM play_log
UNION ALL SELECT 'play_csv', count(*) FROM play_csv
UNION ALL SELECT 'price_paid', count(*) FROM price_paid
UNION ALL SELECT 'price_changes', count(*) FROM price_changes
UNION ALL SELECT 'postcode_grid', count(*) FROM postcode_grid
UNION ALL SELECT 'district_codes', count(*) FROM district_codes
