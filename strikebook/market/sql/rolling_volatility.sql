-- Both volatilities over the 100 closes that end with each close.
WITH closes AS (
    SELECT c.*, log_return FROM $daily_closes AS c LEFT JOIN $daily_returns AS r USING (equity, price_date)
)
SELECT
    equity, last.price_date, count(*) AS observations,
    if(min(past.price) = max(past.price), 0, stddev_pop(past.price)) AS level_volatility,
    stddev_samp(past.log_return) FILTER (past.recency < last.recency + 99) * sqrt(252) AS annual_volatility
FROM closes AS last JOIN closes AS past USING (equity)
WHERE past.recency BETWEEN last.recency AND last.recency + 99
GROUP BY equity, last.price_date
