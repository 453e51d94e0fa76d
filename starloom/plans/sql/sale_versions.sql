-- Every sale's versions, from the monthly tables themselves: each month's table holds the last state of every sale.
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
r AS (SELECT *, n - row_number() OVER (PARTITION BY transaction_unique_identifier, price, date_of_transfer, postcode, property_type,
        old_new, duration, paon, saon, street, locality, town_city, district, county, ppd_category_type ORDER BY n) AS run
      FROM t WHERE present),
v AS (SELECT transaction_unique_identifier, price, date_of_transfer, postcode, property_type, old_new, duration, paon, saon, street,
             locality, town_city, district, county, ppd_category_type, run, min(n) AS first, max(n) AS last FROM r GROUP BY ALL)
SELECT transaction_unique_identifier, nullif(a.month, '') AS valid_from, z.month AS valid_to, price, date_of_transfer, postcode, property_type,
       old_new, duration, paon, saon, street, locality, town_city, district, county, ppd_category_type
FROM v JOIN m a ON a.n = first LEFT JOIN m z ON z.n = last + 1
