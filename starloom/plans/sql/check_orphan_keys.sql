-- Referring rows whose non-empty key has no match in the referenced table.
WITH g AS (SELECT DISTINCT upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS k FROM postcode_grid),
o AS (
  SELECT 'price_paid' AS table_name, 'refs:postcode' AS check_name, count(*) AS v
  FROM price_paid p WHERE p.postcode IS NOT NULL AND upper(replace(trim(p.postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) <> ''
    AND upper(replace(trim(p.postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) NOT IN (SELECT k FROM g WHERE k IS NOT NULL)
  UNION ALL
  SELECT 'postcode_grid', 'refs:admin_district_code', count(*)
  FROM postcode_grid WHERE admin_district_code IS NOT NULL AND admin_district_code <> ''
    AND admin_district_code NOT IN (SELECT district_code FROM district_codes WHERE district_code IS NOT NULL)
  UNION ALL
  SELECT 'price_changes', 'refs:transaction_unique_identifier', count(*)
  FROM price_changes WHERE record_status IN ('C', 'D') AND transaction_unique_identifier IS NOT NULL
    AND transaction_unique_identifier <> ''
    AND transaction_unique_identifier NOT IN (SELECT transaction_unique_identifier FROM price_paid
                                              WHERE transaction_unique_identifier IS NOT NULL))
SELECT table_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM o
