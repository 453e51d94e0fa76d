-- How each month's change file revises sales and mean price per district and year, by comparing whole monthly tables.
WITH b AS (
  SELECT DISTINCT ON (transaction_unique_identifier) * EXCLUDE (record_status), '' AS month, true AS present
  FROM price_paid WHERE record_status = 'A' AND transaction_unique_identifier IS NOT NULL
  ORDER BY transaction_unique_identifier, try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') DESC NULLS LAST,
    date_of_transfer DESC NULLS LAST, price DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST,
    old_new DESC NULLS LAST, duration DESC NULLS LAST, paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST,
    locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST, ppd_category_type DESC NULLS LAST),
c AS (SELECT DISTINCT ON (transaction_unique_identifier, file_month)
             * EXCLUDE (record_status, line_no, file_month), file_month AS month, record_status IN ('A', 'C') AS present
      FROM price_changes WHERE transaction_unique_identifier IS NOT NULL ORDER BY transaction_unique_identifier, file_month, line_no DESC),
e AS (SELECT * FROM b UNION ALL BY NAME SELECT * FROM c),
m AS (SELECT month, row_number() OVER (ORDER BY month) AS n FROM (SELECT '' AS month UNION SELECT file_month FROM price_changes)),
t AS (SELECT DISTINCT ON (e.transaction_unique_identifier, m.n) e.*, m.n FROM m JOIN e ON e.month <= m.month
      ORDER BY e.transaction_unique_identifier, m.n, e.month DESC),
f AS (SELECT n, district, CAST(year(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M')) AS INTEGER) AS year, count(*) AS sales, sum(CAST(price AS BIGINT)) AS total
      FROM t WHERE present AND district IS NOT NULL AND regexp_full_match(price, '[+-]?[0-9]+')
        AND try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') IS NOT NULL GROUP BY ALL),
d AS (SELECT coalesce(a.n, z.n + 1) AS n, coalesce(a.district, z.district) AS district, coalesce(a.year, z.year) AS year,
             coalesce(z.sales, 0) AS sales_before, coalesce(a.sales, 0) AS sales_after, z.total AS before, a.total AS after
      FROM f a FULL JOIN f z ON a.n = z.n + 1 AND a.district = z.district AND a.year = z.year)
SELECT month AS file_month, district, year, sales_before, sales_after, before / sales_before AS mean_before, after / sales_after AS mean_after
FROM d JOIN m USING (n) WHERE n > 1 AND (sales_before <> sales_after OR before IS DISTINCT FROM after)
