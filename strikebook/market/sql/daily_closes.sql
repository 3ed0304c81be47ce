-- The last-loaded usable price per equity and day, ranked newest first.
SELECT *, recency <= 100 AS in_window
FROM (
    SELECT
        equity, price_date, first(loads.price ORDER BY loaded_at DESC, loads.price DESC) AS price,
        count(DISTINCT loads.price) AS versions,
        row_number() OVER (PARTITION BY equity ORDER BY price_date DESC)::INTEGER AS recency
    FROM closing_prices AS loads
    WHERE price_date <= DATE '2019-09-27' AND isfinite(loads.price) AND loads.price > 0
    GROUP BY equity, price_date
)
