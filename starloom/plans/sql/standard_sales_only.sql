-- Current standard-price sales, all sixteen fields.
SELECT DISTINCT * FROM price_paid WHERE record_status = 'A' AND ppd_category_type = 'A'
