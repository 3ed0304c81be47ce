-- The last delivered line for each equity and date.
SELECT * FROM $delivered_price_rows
QUALIFY row_number() OVER (PARTITION BY equity, price_date ORDER BY line_id DESC) = 1
