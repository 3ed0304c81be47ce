-- The runs of five or more equal closes.
SELECT
    equity, min(price_date) AS first_date, max(price_date) AS last_date, price, count(*) AS close_count,
    min(recency) = 1 AS ongoing
FROM (SELECT *, recency - row_number() OVER (PARTITION BY equity, price ORDER BY recency) AS run FROM $daily_closes)
GROUP BY equity, price, run
HAVING count(*) >= 5
