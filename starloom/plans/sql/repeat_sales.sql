-- Properties sold two or more times, with the first and last sale (ties by id ascending).
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'), v AS (
  SELECT upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS postcode, paon, coalesce(saon, '') AS saon, street, trim(trim(transaction_unique_identifier, '}'), '{') AS id,
         CAST(floor(TRY_CAST(trim(price) AS DOUBLE)) AS INTEGER) AS price, CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS date
  FROM s WHERE transaction_unique_identifier IS NOT NULL),
w AS (SELECT * FROM v WHERE price IS NOT NULL AND postcode IS NOT NULL AND street IS NOT NULL),
r AS (SELECT *, count(*) OVER k AS sales,
             row_number() OVER (k ORDER BY date NULLS LAST, id, price) AS f,
             row_number() OVER (k ORDER BY date DESC NULLS LAST, id, price) AS l
      FROM w WINDOW k AS (PARTITION BY postcode, paon, saon, street))
SELECT a.postcode, a.paon, a.saon, a.street, CAST(a.sales AS BIGINT) AS sales,
       a.date AS first_date, a.price AS first_price, b.date AS last_date, b.price AS last_price
FROM r a JOIN r b ON a.postcode = b.postcode AND a.paon IS NOT DISTINCT FROM b.paon
  AND a.saon = b.saon AND a.street = b.street AND a.f = 1 AND b.l = 1
WHERE a.sales >= 2
