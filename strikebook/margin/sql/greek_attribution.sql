-- Each counterpart's corrected margin as the effects of yesterday's sensitivities, and the rest.
WITH yesterday AS (
    SELECT
        *, price_yesterday AS spot, years_yesterday AS t, price_today - price_yesterday AS move,
        (ln(spot / strike) + (0.01 + sigma * sigma / 2) * t) / (sigma * sqrt(t)) AS d1
    FROM $live_options
    WHERE sigma > 0
), weighed AS (
    SELECT
        *, (call_put = 'P')::INTEGER AS put, exp(-d1 * d1 / 2) / sqrt(2 * pi()) AS density,
        list_transform([d1, d1 - sigma * sqrt(t)], lambda z: $normal_probability) AS n
    FROM yesterday
), foreseen AS (
    SELECT
        instrument_id, (n[1] - put) * move AS by_delta,
        density / (spot * sigma * sqrt(t)) * move * move / 2 AS by_gamma,
        (-spot * density * sigma / (2 * sqrt(t)) - 0.01 * strike * exp(-0.01 * t) * (n[2] - put)) / 365 AS by_theta
    FROM weighed
)
SELECT
    cpty_id, sum(shares * coalesce(by_delta, 0)) AS delta_effect, sum(shares * coalesce(by_gamma, 0)) AS gamma_effect,
    sum(shares * coalesce(by_theta, 0)) AS theta_effect,
    sum(shares * (value_change - coalesce(by_delta + by_gamma + by_theta, 0))) AS unexplained
FROM (SELECT *, contracts * lot_size AS shares FROM $contract_legs) AS legs
JOIN $instrument_values_corrected AS valued USING (instrument_id)
LEFT JOIN foreseen USING (instrument_id)
WHERE isfinite(shares * value_change)
GROUP BY cpty_id
