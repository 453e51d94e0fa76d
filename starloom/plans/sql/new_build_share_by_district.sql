-- Share of new builds per district (as written) and year.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A')
SELECT district, CAST(year(CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE)) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE old_new = 'Y') AS BIGINT) AS new_builds,
       count(*) FILTER (WHERE old_new = 'Y') / count(*) AS share
FROM s GROUP BY 1, 2
