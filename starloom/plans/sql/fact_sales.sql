-- Sale fact: one row per id with integer price, date, postcode, address, year and month.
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
  SELECT trim(trim(transaction_unique_identifier, '}'), '{') AS id, CAST(floor(TRY_CAST(trim(price) AS DOUBLE)) AS INTEGER) AS price, CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS date, upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS postcode, concat_ws('; ', street, paon, CASE WHEN saon <> '' THEN saon END) AS address FROM o)
SELECT id, price, date, postcode, address, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month
FROM f WHERE id IS NOT NULL AND postcode IS NOT NULL
