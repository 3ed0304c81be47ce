-- The products listed as single stock options.
SELECT DISTINCT product_id AS product
FROM vendor_codes
WHERE legal_product_group = 'SINGLE STOCK OPTIONS' AND product_id IS NOT NULL
