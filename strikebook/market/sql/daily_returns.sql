-- The log return from each close to the next, dated by the later one.
SELECT equity, price_date, recency, ln(price / lag(price) OVER (PARTITION BY equity ORDER BY price_date)) AS log_return
FROM $daily_closes
QUALIFY log_return IS NOT NULL
