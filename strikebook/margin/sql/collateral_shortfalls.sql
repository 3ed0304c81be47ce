-- The counterparts whose collateral doesn't cover the day's loss.
SELECT *, amount_due - collateral AS shortfall
FROM (
    SELECT
        calls.cpty_id, cpty_name, c.cpty_id IS NOT NULL AS on_file, -margin_call AS amount_due,
        if(isfinite(c.collateral), greatest(c.collateral, 0), 0) AS collateral
    FROM $rounded_margin AS calls LEFT JOIN counterparts AS c ON c.cpty_id = calls.cpty_id
)
WHERE shortfall > 0.005
