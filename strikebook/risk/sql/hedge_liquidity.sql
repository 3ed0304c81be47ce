-- The days it takes to trade each delta as a quarter of the share's recent daily volume.
WITH recent AS (
    SELECT equity, if(total_volume > 0, total_volume, 0) AS traded
    FROM $delivered_days
    WHERE price_date <= DATE '2019-09-27'
    QUALIFY row_number() OVER (PARTITION BY equity ORDER BY price_date DESC) <= 20
)
SELECT
    cpty_id, underlying, delta, daily_volume, 4 * abs(delta) / nullif(daily_volume, 0) AS days_to_hedge,
    CASE WHEN equity IS NULL THEN 'no_prices' WHEN days_to_hedge IS NULL THEN 'no_trades' END AS reason
FROM $portfolio_greeks AS greeks
LEFT JOIN (SELECT equity, avg(traded) AS daily_volume FROM recent GROUP BY equity) AS volumes ON equity = underlying
