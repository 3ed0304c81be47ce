-- The price-level volatility and both days' prices per equity.
SELECT
    equity, if(min(price) = max(price), 0, stddev_pop(price)) AS volatility,
    max(price) FILTER (price_date = DATE '2019-09-27') AS price_today,
    max(price) FILTER (price_date = DATE '2019-09-26') AS price_yesterday,
    count(*) AS observations, min(price_date) AS window_start
FROM $daily_closes
WHERE in_window
GROUP BY equity
HAVING price_today IS NOT NULL AND price_yesterday IS NOT NULL
