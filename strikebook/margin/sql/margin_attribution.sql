-- Each counterpart's corrected margin as a price effect and a time effect.
SELECT
    cpty_id, sum(shares * (worth[2] - worth[1])) AS price_effect, sum(shares * (worth[3] - worth[2])) AS time_effect,
    sum(shares * (worth[3] - worth[1])) AS total_change
FROM (SELECT *, contracts * lot_size AS shares FROM $contract_legs) AS legs
JOIN $value_steps AS steps USING (instrument_id)
WHERE isfinite(shares * (worth[3] - worth[1]))
GROUP BY cpty_id
