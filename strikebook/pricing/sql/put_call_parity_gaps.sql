-- How far each day's mean call and put premiums of equal terms lie from parity.
SELECT
    underlying, expiry, strike, trade_date,
    sum(volume * premium) FILTER (call_put <> 'P') / sum(volume) FILTER (call_put <> 'P') AS call_premium,
    sum(volume * premium) FILTER (call_put = 'P') / sum(volume) FILTER (call_put = 'P') AS put_premium,
    call_premium - put_premium - price + strike * exp(-0.01 * t) AS parity_gap
FROM $trades AS trades JOIN $daily_closes AS closes ON equity = underlying AND price_date = trade_date
WHERE volume > 0 AND isfinite(premium) AND premium > 0 AND t >= 0
GROUP BY underlying, expiry, strike, trade_date, price, t
HAVING call_premium IS NOT NULL AND put_premium IS NOT NULL
