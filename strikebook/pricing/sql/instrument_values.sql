-- Every option's standard value on both days.
WITH valued AS (
    SELECT *, $standard_option_value AS worth
    FROM (
        SELECT *, price_today AS spot, volatility AS sigma, unnest([years_today, years_yesterday]) AS t,
            unnest([true, false]) AS is_today
        FROM $instrument_market_data
    )
)
SELECT
    instrument_id, underlying, years_today, max(worth) FILTER (is_today) AS value_today,
    max(worth) FILTER (NOT is_today) AS value_yesterday, value_today - value_yesterday AS value_change
FROM valued
GROUP BY instrument_id, underlying, years_today
