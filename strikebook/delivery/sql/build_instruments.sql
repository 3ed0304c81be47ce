-- The day's instruments, numbered in file order.
SELECT
    row_number() OVER (ORDER BY line_id) - 1 AS instrument_id, product, file_prefix AS underlying, call_put, expiry,
    current_strike / pow(10, strike_decimals) AS strike, exchange_code, currency, shares_per_contract AS lot_size
FROM $filter_series AS series JOIN product_map USING (product)
WHERE current_strike > 1 AND product IN $filter_product_group
