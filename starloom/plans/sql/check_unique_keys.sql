-- Key values found on two or more distinct rows, per table (null keys ignored).
WITH u AS (
  SELECT 'song_records' AS table_name, count(*) AS v FROM (
    SELECT song_id FROM (SELECT DISTINCT * FROM song_records) WHERE song_id IS NOT NULL
    GROUP BY song_id HAVING count(*) > 1)
  UNION ALL SELECT 'play_log', count(*) FROM (
    SELECT sessionId, itemInSession FROM (SELECT DISTINCT * FROM play_log)
    WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL
    GROUP BY sessionId, itemInSession HAVING count(*) > 1)
  UNION ALL SELECT 'price_paid', count(*) FROM (
    SELECT transaction_unique_identifier FROM (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A')
    WHERE transaction_unique_identifier IS NOT NULL
    GROUP BY transaction_unique_identifier HAVING count(*) > 1)
  UNION ALL SELECT 'postcode_grid', count(*) FROM (
    SELECT k FROM (SELECT DISTINCT *, upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS k FROM postcode_grid) WHERE k IS NOT NULL
    GROUP BY k HAVING count(*) > 1)
  UNION ALL SELECT 'district_codes', count(*) FROM (
    SELECT district_code FROM (SELECT DISTINCT * FROM district_codes) WHERE district_code IS NOT NULL
    GROUP BY district_code HAVING count(*) > 1))
SELECT table_name, 'unique' AS check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM u
