-- The annual volatility of the returns among each equity's newest 100 closes.
SELECT
    equity, max(price_date) AS last_date, count(log_return) AS return_count,
    stddev_samp(log_return) * sqrt(252) AS annual_volatility
FROM $daily_closes AS closes
LEFT JOIN (SELECT * FROM $daily_returns WHERE recency < 100) AS recent USING (equity, price_date)
GROUP BY equity
