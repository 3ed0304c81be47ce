-- Each equity's latest prices and volatility once all loads have arrived.
SELECT
    equity, max(price_date) AS last_date, arg_max(price, price_date) AS last_price,
    max(price) FILTER (recency = 2) AS previous_price, count(*) AS observations, stddev_pop(price) AS volatility
FROM $daily_closes
WHERE in_window
GROUP BY equity
