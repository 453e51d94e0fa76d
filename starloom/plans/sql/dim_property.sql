-- One row per non-empty address with type, flag and tenure of its latest sale.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'), p AS (
  SELECT concat_ws('; ', street, paon, CASE WHEN saon <> '' THEN saon END) AS address, CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS date, trim(trim(transaction_unique_identifier, '}'), '{') AS id, CASE property_type WHEN 'D' THEN 'detached' WHEN 'S' THEN 'semi-detached' WHEN 'T' THEN 'terraced' WHEN 'F' THEN 'flat' WHEN 'O' THEN 'other' END AS property_type, coalesce(old_new = 'Y', false) AS is_new,
         CASE WHEN duration = 'F' THEN 'freehold' ELSE 'leasehold' END AS duration FROM s)
SELECT address, property_type, is_new, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY date DESC NULLS LAST, id DESC NULLS LAST,
         property_type DESC NULLS LAST, is_new DESC NULLS LAST, duration DESC NULLS LAST) AS rn
  FROM p WHERE address <> '')
WHERE rn = 1
