-- Sales and mean price within 10 km of every place, per year, by measuring every place against every postcode with sales.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'),
v AS (SELECT upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS code,
             year(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M')) AS year, CAST(price AS BIGINT) AS price
      FROM s WHERE regexp_full_match(price, '[+-]?[0-9]+') AND try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') IS NOT NULL),
n AS (SELECT code, year, count(*) AS sales, sum(price) AS value FROM v WHERE code IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT postcode, upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS code,
             CAST(eastings AS INTEGER) AS eastings, CAST(northings AS INTEGER) AS northings
      FROM postcode_grid WHERE regexp_full_match(eastings, '[+-]?[0-9]+') AND regexp_full_match(northings, '[+-]?[0-9]+')),
q AS (SELECT * FROM p WHERE code IN (SELECT code FROM n)),
c AS (SELECT DISTINCT a.postcode, a.eastings, a.northings, q.code FROM p a JOIN q
      ON (a.eastings - q.eastings) ** 2 + (a.northings - q.northings) ** 2 <= 10000.0 ** 2)
SELECT postcode, CAST(year AS INTEGER) AS year, eastings, northings, CAST(sum(sales) AS BIGINT) AS sales, sum(value) / sum(sales) AS mean_price
FROM c JOIN n USING (code) GROUP BY postcode, year, eastings, northings
