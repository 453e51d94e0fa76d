-- One row per sale id with its postcode's district, country and grid coordinates.
WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A'), o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trim(trim(transaction_unique_identifier, '}'), '{')
      ORDER BY CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) DESC NULLS LAST,
               date_of_transfer DESC NULLS LAST, price DESC NULLS LAST, postcode DESC NULLS LAST,
               property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST,
               paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST,
               locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST,
               county DESC NULLS LAST, ppd_category_type DESC NULLS LAST,
               record_status DESC NULLS LAST) AS rn
    FROM s WHERE transaction_unique_identifier IS NOT NULL)
  WHERE rn = 1), d AS (
  SELECT district_code, district_name FROM (
    SELECT *, row_number() OVER (PARTITION BY district_code ORDER BY pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM district_codes))
  WHERE rn = 1), l AS (
  SELECT trim(trim(transaction_unique_identifier, '}'), '{') AS id, CAST(floor(TRY_CAST(trim(price) AS DOUBLE)) AS INTEGER) AS price, CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE) AS date, upper(replace(trim(x.postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS postcode,
         d.district_name AS district, CASE substr(g.country_code, 1, 1) WHEN 'E' THEN 'England' WHEN 'W' THEN 'Wales' WHEN 'S' THEN 'Scotland' WHEN 'N' THEN 'Northern Ireland' END AS country,
         CASE WHEN regexp_full_match(g.eastings, '[+-]?[0-9]+') THEN CAST(g.eastings AS INTEGER) END AS eastings,
         CASE WHEN regexp_full_match(g.northings, '[+-]?[0-9]+') THEN CAST(g.northings AS INTEGER) END AS northings
  FROM o x
  JOIN postcode_grid g ON upper(replace(trim(x.postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) = upper(replace(trim(g.postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', ''))
  LEFT JOIN d ON g.admin_district_code = d.district_code
  WHERE x.transaction_unique_identifier IS NOT NULL)
SELECT id, price, date, postcode, district, country, eastings, northings FROM l
