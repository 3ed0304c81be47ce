-- How often the next day's loss exceeded each counterpart's value at risk.
WITH moves AS $daily_returns, live AS (
    SELECT *, annual_volatility AS sigma, (expiry - valuation_date) / 365 AS t
    FROM instruments JOIN $daily_market_data AS market ON equity = underlying
    WHERE valuation_date BETWEEN DATE '2019-09-13' AND DATE '2019-09-26' AND expiry >= valuation_date
        AND annual_volatility IS NOT NULL AND isfinite(strike) AND strike > 0 AND isfinite(lot_size) AND lot_size > 0
), scenarios AS (
    SELECT valuation_date, price_date AS scenario
    FROM (SELECT DISTINCT valuation_date FROM live) AS tested
    JOIN (SELECT DISTINCT price_date FROM moves) AS past ON price_date <= valuation_date
    QUALIFY row_number() OVER (PARTITION BY valuation_date ORDER BY price_date DESC) <= 100
    UNION
    SELECT valuation_date, valuation_date + if(isodow(valuation_date) = 5, 3, 1) FROM live
), unshocked AS (
    SELECT instrument_id, valuation_date, lot_size, $option_value AS value_today
    FROM (SELECT *, price AS spot FROM live)
), shocked AS (
    SELECT instrument_id, valuation_date, scenario, $option_value AS worth
    FROM (
        SELECT live.*, scenario, price * exp(coalesce(log_return, 0)) AS spot
        FROM live JOIN scenarios USING (valuation_date)
        LEFT JOIN moves ON moves.equity = underlying AND price_date = scenario
    )
), positions AS (
    SELECT cpty_id, instrument_id, valuation_date, value_today, sum(contracts) * unshocked.lot_size AS shares
    FROM $contract_legs AS legs JOIN unshocked USING (instrument_id)
    WHERE trade_date <= valuation_date
    GROUP BY cpty_id, instrument_id, valuation_date, value_today, unshocked.lot_size
    HAVING sum(contracts) <> 0
), tested AS (
    SELECT
        cpty_id, max(loss) FILTER (scenario > valuation_date) AS realised,
        list(loss ORDER BY loss DESC) FILTER (scenario <= valuation_date) AS simulated
    FROM (
        SELECT cpty_id, valuation_date, scenario, sum(shares * (value_today - worth)) AS loss
        FROM positions JOIN shocked USING (instrument_id, valuation_date)
        GROUP BY ALL
    )
    GROUP BY cpty_id, valuation_date
)
SELECT cpty_id, count(*) AS tested_days, count(*) FILTER (excess > 0.01) AS breaches, max(excess) AS worst_excess
FROM (SELECT cpty_id, realised - simulated[ceil(len(simulated) / 20)::INTEGER] AS excess FROM tested)
GROUP BY cpty_id
