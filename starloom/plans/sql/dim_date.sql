-- One row per sale date with year, month, day, ISO week and weekday (1 = Sunday).
WITH t AS (SELECT DISTINCT CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS date FROM price_paid WHERE record_status = 'A')
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday
FROM t WHERE date IS NOT NULL
