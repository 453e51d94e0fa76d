-- Text values that do not fit their declared type, length or domain ("" and null pass).
WITH v AS (
  SELECT 'price_paid' AS table_name, 'price:type' AS check_name,
         count(*) FILTER (WHERE price <> '' AND NOT regexp_full_match(price, '[+-]?[0-9]+')) AS n FROM price_paid
  UNION ALL SELECT 'price_paid', 'date_of_transfer:type',
         count(*) FILTER (WHERE date_of_transfer <> '' AND try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') IS NULL) FROM price_paid
  UNION ALL SELECT 'price_paid', 'postcode:length',
         count(*) FILTER (WHERE postcode <> '' AND length(upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', ''))) > 7) FROM price_paid
  UNION ALL SELECT 'price_paid', 'property_type:domain',
         count(*) FILTER (WHERE property_type <> '' AND property_type NOT IN ('D', 'S', 'T', 'F', 'O')) FROM price_paid
  UNION ALL SELECT 'price_paid', 'duration:domain',
         count(*) FILTER (WHERE duration <> '' AND duration NOT IN ('F', 'L')) FROM price_paid
  UNION ALL SELECT 'postcode_grid', 'eastings:type',
         count(*) FILTER (WHERE eastings <> '' AND NOT regexp_full_match(eastings, '[+-]?[0-9]+')) FROM postcode_grid
  UNION ALL SELECT 'postcode_grid', 'northings:type',
         count(*) FILTER (WHERE northings <> '' AND NOT regexp_full_match(northings, '[+-]?[0-9]+')) FROM postcode_grid
  UNION ALL SELECT 'play_csv', 'ts:type',
         count(*) FILTER (WHERE ts <> '' AND TRY_CAST(trim(ts) AS DOUBLE) IS NULL) FROM play_csv)
SELECT table_name, check_name, CAST(n AS BIGINT) AS violations, n = 0 AS passed FROM v
