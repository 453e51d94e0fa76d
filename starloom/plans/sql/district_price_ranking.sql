-- Per year, the 5 districts with the highest mean price among those with at least 10 sales.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'), v AS (SELECT *, CAST(floor(TRY_CAST(trim(price) AS DOUBLE)) AS INTEGER) AS p, CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS dt FROM s),
m AS (SELECT CAST(year(dt) AS INTEGER) AS year, district, avg(p) AS mean_price,
             CAST(count(*) AS BIGINT) AS sales
      FROM v WHERE p IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY mean_price DESC,
                                                    district NULLS LAST) AS INTEGER) AS rank FROM m)
SELECT year, rank, district, mean_price, sales FROM r WHERE rank <= 5
