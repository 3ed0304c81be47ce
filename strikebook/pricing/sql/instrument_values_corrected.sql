-- Every live option's corrected value on both days.
SELECT
    instrument_id, underlying, sigma AS annual_volatility, worth[3] AS value_today, worth[1] AS value_yesterday,
    worth[3] - worth[1] AS value_change
FROM $value_steps
