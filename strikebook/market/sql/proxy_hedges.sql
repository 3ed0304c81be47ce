-- For each equity, the three of the 50 most traded underlyings that correlate best with it.
WITH moves AS $daily_returns, candidates AS (
    SELECT underlying FROM deals WHERE underlying IS NOT NULL GROUP BY underlying
    ORDER BY count(*) DESC, underlying LIMIT 50
), pairs AS (
    SELECT a.equity, b.equity AS proxy, corr(a.log_return, b.log_return) AS correlation, count(*) AS common_days
    FROM moves AS a JOIN moves AS b USING (price_date)
    WHERE a.equity <> b.equity AND b.equity IN (SELECT underlying FROM candidates)
    GROUP BY a.equity, b.equity
    HAVING count(*) >= 30 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
SELECT
    equity, row_number() OVER (PARTITION BY equity ORDER BY round(correlation, 9) DESC, proxy)::INTEGER AS place,
    proxy, correlation, common_days
FROM pairs
QUALIFY place <= 3
