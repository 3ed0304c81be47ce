-- The cash that moves each day under each counterpart's threshold and minimum transfer amount.
WITH RECURSIVE days AS MATERIALIZED (
    SELECT
        valuation_date, cpty_id, margin_call, row_number() OVER so_far AS step,
        sum(round(100 * margin_call)) OVER so_far AS running,
        if(isfinite(threshold) AND threshold > 0, floor(100 * threshold + 0.5), 0) AS unsecured,
        if(isfinite(minimum_transfer) AND minimum_transfer > 0, floor(100 * minimum_transfer + 0.5), 0) AS smallest
    FROM $margin_backfill AS calls LEFT JOIN margin_terms USING (cpty_id)
    WINDOW so_far AS (PARTITION BY cpty_id ORDER BY valuation_date)
), gaps AS (
    SELECT *, running - least(greatest(running, -unsecured), unsecured) AS target FROM days
), payments AS (
    SELECT DISTINCT cpty_id, 0::BIGINT AS step, 0::DOUBLE AS earlier, 0::DOUBLE AS paid FROM days
    UNION ALL
    SELECT gaps.cpty_id, gaps.step, paid, if(abs(target - paid) > smallest, target, paid)
    FROM payments JOIN gaps ON gaps.cpty_id = payments.cpty_id AND gaps.step = payments.step + 1
)
SELECT
    valuation_date, cpty_id, margin_call, running / 100 AS running_call, (paid - earlier) / 100 AS transfer,
    (running - paid) / 100 AS carried
FROM days JOIN payments USING (cpty_id, step)
