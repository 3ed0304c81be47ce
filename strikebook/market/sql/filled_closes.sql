-- Every equity on the common calendar, with its last close carried forward.
WITH closes AS (
    SELECT *, dense_rank() OVER (ORDER BY price_date) AS n FROM $daily_closes
), grid AS (
    SELECT equity, price_date, n
    FROM (SELECT equity, min(n) AS first_n FROM closes GROUP BY equity) AS equities
    JOIN (SELECT DISTINCT price_date, n FROM closes) AS calendar ON n >= first_n
)
SELECT grid.equity, grid.price_date, price, closes.price_date AS source_date,
    (grid.n - closes.n)::INTEGER AS days_carried
FROM grid ASOF JOIN closes ON grid.equity = closes.equity AND grid.n >= closes.n
