-- The sensitivities of each live option that has time and volatility left.
WITH scored AS (
    SELECT
        *, price_today AS spot, years_today AS t, (call_put = 'P')::INTEGER AS put,
        (ln(spot / strike) + (0.01 + sigma * sigma / 2) * t) / (sigma * sqrt(t)) AS d1
    FROM $live_options
    WHERE years_today > 0 AND sigma > 0
), weighed AS (
    SELECT
        *, exp(-d1 * d1 / 2) / sqrt(2 * pi()) AS density, strike * exp(-0.01 * t) AS discounted,
        list_transform([d1, d1 - sigma * sqrt(t)], lambda z: $normal_probability) AS n
    FROM scored
)
SELECT
    instrument_id, n[1] - put AS delta, density / (spot * sigma * sqrt(t)) AS gamma, spot * density * sqrt(t) AS vega,
    -spot * density * sigma / (2 * sqrt(t)) - 0.01 * discounted * (n[2] - put) AS theta,
    t * discounted * (n[2] - put) AS rho, abs(n[2] - put) AS exercise_probability
FROM weighed
