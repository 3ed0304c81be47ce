-- Each deal's model premium from the last close known on its trade date.
WITH history AS (
    SELECT equity, price_date AS spot_date, price AS spot, annual_volatility AS sigma
    FROM $daily_closes AS closes JOIN $rolling_volatility AS rolling USING (equity, price_date)
), valued AS (
    SELECT *, $option_value AS model_premium
    FROM $trades AS trades ASOF JOIN history ON underlying = equity AND trade_date >= spot_date
    WHERE t > 0 AND sigma IS NOT NULL
)
SELECT deal_id, spot_date, spot, model_premium, if(isfinite(premium), premium - model_premium, NULL) AS overpaid
FROM valued
