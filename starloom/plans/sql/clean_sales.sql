-- Current sales, decoded, with a parsed date and a composed address.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A')
SELECT transaction_unique_identifier, price, CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS date, postcode,
       CASE property_type WHEN 'D' THEN 'detached' WHEN 'S' THEN 'semi-detached' WHEN 'T' THEN 'terraced' WHEN 'F' THEN 'flat' WHEN 'O' THEN 'other' END AS property_type, coalesce(old_new = 'Y', false) AS is_new, CASE WHEN duration = 'F' THEN 'freehold' ELSE 'leasehold' END AS duration, concat_ws('; ', street, paon, CASE WHEN saon <> '' THEN saon END) AS address,
       town_city, district, county, ppd_category_type
FROM s
