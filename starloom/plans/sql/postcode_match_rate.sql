-- Per sale year: current sales, sales with a postcode, sales whose postcode is in the directory.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'),
v AS (SELECT upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS pc,
             CAST(year(CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE)) AS INTEGER) AS year
      FROM s WHERE transaction_unique_identifier IS NOT NULL),
g AS (SELECT DISTINCT upper(replace(trim(postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS pc
      FROM postcode_grid)
SELECT year, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(v.pc) AS BIGINT) AS with_postcode,
       CAST(count(*) FILTER (WHERE v.pc IN (SELECT pc FROM g WHERE pc IS NOT NULL)) AS BIGINT) AS matched,
       count(*) FILTER (WHERE v.pc IN (SELECT pc FROM g WHERE pc IS NOT NULL)) / count(*) AS match_rate
FROM v GROUP BY year
