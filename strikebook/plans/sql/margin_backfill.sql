-- Each counterpart's margin call on every weekday from 2019-08-19.
WITH inputs AS (
    SELECT
        *, price AS spot, level_volatility AS sigma, unnest([1, -1]) AS weight,
        (expiry - unnest([valuation_date, previous_date])) / 365 AS t
    FROM instruments JOIN $daily_market_data AS market ON equity = underlying
    WHERE valuation_date >= DATE '2019-08-19'
), changes AS (
    SELECT instrument_id, valuation_date, sum(weight * $standard_option_value) AS value_change FROM inputs GROUP BY 1, 2
)
SELECT valuation_date, cpty_id, floor(100 * sum(contracts * lot_size * value_change) + 0.5) / 100 AS margin_call
FROM $contract_legs AS legs JOIN changes USING (instrument_id)
WHERE trade_date <= valuation_date AND isfinite(contracts * lot_size * value_change)
GROUP BY valuation_date, cpty_id
