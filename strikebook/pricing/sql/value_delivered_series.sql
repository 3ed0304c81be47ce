-- The standard values, with the delivery standing in for the stored instruments and prices.
WITH instruments AS $build_instruments, closing_prices AS (
    SELECT equity, price_date, close_price AS price, 0 AS loaded_at FROM $delivered_price_rows
)
SELECT instrument_id, underlying, price_today, volatility, value_today, value_change
FROM $instrument_values AS valued JOIN $market_data AS market ON equity = underlying
