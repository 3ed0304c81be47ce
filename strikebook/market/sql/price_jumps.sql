-- The returns that are more than five times the deviation of the 20 before them.
SELECT
    equity, price_date, log_return, stddev_samp(log_return) OVER earlier AS usual_move,
    lead(log_return) OVER (PARTITION BY equity ORDER BY price_date) / log_return <= -0.5 AS bounced_back
FROM $daily_returns
WINDOW earlier AS (PARTITION BY equity ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND abs(log_return) > greatest(5 * usual_move, 0.01)
