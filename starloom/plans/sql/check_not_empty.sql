-- One row per input table: violations = 1 when it has no rows.
SELECT t AS table_name, 'not_empty' AS check_name, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, n > 0 AS passed
FROM (SELECT 'song_records' AS t, count(*) AS n FROM song_records
      UNION ALL SELECT 'play_log', count(*) FROM play_log
      UNION ALL SELECT 'play_csv', count(*) FROM play_csv
      UNION ALL SELECT 'price_paid', count(*) FROM price_paid
      UNION ALL SELECT 'price_changes', count(*) FROM price_changes
      UNION ALL SELECT 'postcode_grid', count(*) FROM postcode_grid
      UNION ALL SELECT 'district_codes', count(*) FROM district_codes)
