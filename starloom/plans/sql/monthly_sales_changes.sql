-- Sales after the 2024-01 change file: A and C set the id's row, D removes it.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'), o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_unique_identifier
      ORDER BY CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) DESC NULLS LAST,
               date_of_transfer DESC NULLS LAST, price DESC NULLS LAST, postcode DESC NULLS LAST,
               property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST,
               paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST,
               locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST,
               county DESC NULLS LAST, ppd_category_type DESC NULLS LAST,
               record_status DESC NULLS LAST) AS rn
    FROM s WHERE transaction_unique_identifier IS NOT NULL)
  WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_unique_identifier ORDER BY line_no DESC) AS rn
        FROM price_changes WHERE file_month = '2024-01' AND transaction_unique_identifier IS NOT NULL)
      WHERE rn = 1)
SELECT * EXCLUDE (record_status) FROM o
WHERE transaction_unique_identifier NOT IN (SELECT transaction_unique_identifier FROM c)
UNION ALL
SELECT * EXCLUDE (record_status, file_month, line_no) FROM c WHERE record_status IN ('A', 'C')
