-- Each counterpart's value at risk under the returns of the newest 100 dates.
WITH moves AS $daily_returns, scenarios AS (
    SELECT *, unnest((SELECT list(DISTINCT price_date ORDER BY price_date DESC)[1:100] FROM moves)) AS scenario
    FROM $live_options
), shocked AS (
    SELECT scenarios.*, price_today * exp(coalesce(log_return, 0)) AS spot, years_today AS t
    FROM scenarios LEFT JOIN moves ON equity = underlying AND price_date = scenario
), losses AS (
    SELECT cpty_id, count(*) AS position_count, sum(shares * (value_today - worth)) AS loss
    FROM $risk_positions AS positions
    JOIN $instrument_values_corrected AS today USING (instrument_id)
    JOIN (SELECT instrument_id, scenario, $option_value AS worth FROM shocked) AS revalued USING (instrument_id)
    GROUP BY cpty_id, scenario
    QUALIFY row_number() OVER (PARTITION BY cpty_id ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY cpty_id) / 20)
)
SELECT cpty_id, position_count, min(loss) AS var_95, avg(loss) AS expected_shortfall, max(loss) AS worst_loss
FROM losses
GROUP BY cpty_id, position_count
