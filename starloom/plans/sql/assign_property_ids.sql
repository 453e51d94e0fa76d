-- Sales with the number of their (type, new-build, tenure) combination, nulls first.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'), o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trim(trim(transaction_unique_identifier, '}'), '{')
      ORDER BY CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) DESC NULLS LAST,
               date_of_transfer DESC NULLS LAST, price DESC NULLS LAST, postcode DESC NULLS LAST,
               property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST,
               paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST,
               locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST,
               county DESC NULLS LAST, ppd_category_type DESC NULLS LAST,
               record_status DESC NULLS LAST) AS rn
    FROM s WHERE transaction_unique_identifier IS NOT NULL)
  WHERE rn = 1), f AS (
  SELECT trim(trim(transaction_unique_identifier, '}'), '{') AS id, CASE property_type WHEN 'D' THEN 'detached' WHEN 'S' THEN 'semi-detached' WHEN 'T' THEN 'terraced' WHEN 'F' THEN 'flat' WHEN 'O' THEN 'other' END AS property_type, coalesce(old_new = 'Y', false) AS is_new, CASE WHEN duration = 'F' THEN 'freehold' ELSE 'leasehold' END AS duration FROM o)
SELECT id, property_type, is_new, duration,
       CAST(dense_rank() OVER (ORDER BY property_type NULLS FIRST, is_new NULLS FIRST,
                                        duration NULLS FIRST) AS BIGINT) AS property_id
FROM f
