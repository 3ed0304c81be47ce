-- Each counterpart's margin by underlying and expiry, with subtotals.
SELECT
    cpty_id,
    CASE grouping(underlying, expiry) WHEN 0 THEN 'expiry' WHEN 1 THEN 'underlying' ELSE 'total' END AS line_kind,
    underlying, expiry, count(*) AS leg_count, sum(amount) AS amount
FROM $margin_legs AS legs JOIN instruments USING (instrument_id)
GROUP BY cpty_id, ROLLUP (underlying, expiry)
