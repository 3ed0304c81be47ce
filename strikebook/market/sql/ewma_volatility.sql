-- The exponentially weighted volatility after each return.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY equity ORDER BY price_date) AS n FROM $daily_returns
), path AS (
    SELECT equity, n, log_return * log_return AS variance FROM moves WHERE n = 1
    UNION ALL
    SELECT moves.equity, moves.n, 0.94 * variance + 0.06 * log_return * log_return
    FROM path JOIN moves ON moves.equity = path.equity AND moves.n = path.n + 1
)
SELECT equity, price_date, log_return, sqrt(252 * variance) AS annual_volatility FROM path JOIN moves USING (equity, n)
