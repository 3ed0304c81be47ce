-- The day's instruments, with the number of price rows of each one's underlying.
SELECT listed.*, coalesce(counts.price_rows, 0) AS price_rows
FROM $build_instruments AS listed
LEFT JOIN (SELECT equity, count(*) AS price_rows FROM $delivered_price_rows GROUP BY equity) AS counts
    ON equity = underlying
