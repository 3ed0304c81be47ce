-- Each counterpart's loss per underlying under every pair of a price shock and a volatility shock.
WITH shocked AS (
    SELECT * EXCLUDE (sigma), price_today * spot_shock AS spot, sigma * sigma_shock AS sigma, years_today AS t
    FROM (
        SELECT *, unnest([0.75, 1, 1.25]::DOUBLE[]) AS sigma_shock
        FROM (SELECT *, unnest([0.85, 0.9, 0.95, 1, 1.05, 1.1, 1.15]::DOUBLE[]) AS spot_shock FROM $live_options)
    )
), revalued AS (
    SELECT instrument_id, spot_shock, sigma_shock, $option_value AS worth FROM shocked
)
SELECT cpty_id, positions.underlying, spot_shock, sigma_shock, sum(shares * (value_today - worth)) AS loss
FROM $risk_positions AS positions
JOIN $instrument_values_corrected AS today USING (instrument_id)
JOIN revalued USING (instrument_id)
GROUP BY ALL
