-- Each live option's value yesterday, after the price has moved, and after the day has passed as well.
SELECT instrument_id, underlying, sigma, list($option_value ORDER BY step) AS worth
FROM (
    SELECT
        *, unnest([1, 2, 3]) AS step, unnest([price_yesterday, price_today, price_today]) AS spot,
        unnest([years_yesterday, years_yesterday, years_today]) AS t
    FROM $live_options
)
GROUP BY instrument_id, underlying, sigma
