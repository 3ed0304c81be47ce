-- Each equity's regression on the mean return of all equities.
SELECT
    equity, count(*) AS return_count,
    CASE WHEN min(market) < max(market)
        THEN if(min(log_return) < max(log_return), regr_slope(log_return, market), 0) END AS beta,
    CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
        THEN corr(log_return, market) END AS correlation
FROM (SELECT *, avg(log_return) OVER (PARTITION BY price_date) AS market FROM $daily_returns)
GROUP BY equity
HAVING count(*) >= 20
