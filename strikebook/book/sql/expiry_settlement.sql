-- The cash due on positions in expired options.
SELECT
    cpty_id, instrument_id, expiry, net_volume, price AS settlement_price,
    if(price IS NULL, NULL,
        net_volume * lot_size * greatest(0, if(call_put = 'P', strike - price, price - strike))) AS cash
FROM (
    SELECT * FROM $net_positions AS positions JOIN instruments USING (instrument_id)
    WHERE net_volume <> 0 AND expiry <= DATE '2019-09-27'
        AND isfinite(strike) AND strike > 0 AND isfinite(lot_size) AND lot_size > 0
) AS expired
ASOF LEFT JOIN $daily_closes AS closes ON underlying = equity AND expiry >= price_date
