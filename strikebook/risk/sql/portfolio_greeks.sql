-- Each counterpart's sensitivities per underlying.
SELECT
    cpty_id, underlying, count(*) AS position_count, sum(shares * g.delta) AS delta, sum(shares * g.gamma) AS gamma,
    sum(shares * g.vega) AS vega, sum(shares * g.theta) AS theta, sum(shares * g.delta) * price_today AS cash_delta
FROM $risk_positions AS positions JOIN $option_greeks AS g USING (instrument_id)
GROUP BY cpty_id, underlying, price_today
