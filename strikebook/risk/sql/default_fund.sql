-- Each counterpart's share of a fund that covers the two costliest groups in the worst scenario.
WITH members AS (
    SELECT
        cpty_id, coalesce(head, cpty_id) AS group_id, spot_shock, sigma_shock,
        greatest(loss - if(isfinite(collateral), greatest(collateral, 0), 0), 0) AS uncovered
    FROM (SELECT cpty_id, spot_shock, sigma_shock, sum(loss) AS loss FROM $stress_losses GROUP BY ALL) AS totals
    LEFT JOIN counterparts USING (cpty_id)
    LEFT JOIN $ultimate_parents AS heads USING (cpty_id)
), costs AS (
    SELECT list_sum(list(loss ORDER BY loss DESC)[1:2]) AS cost
    FROM (SELECT spot_shock, sigma_shock, group_id, sum(uncovered) AS loss FROM members GROUP BY ALL)
    GROUP BY spot_shock, sigma_shock
)
SELECT
    cpty_id, group_id, initial_margin, uncovered_loss,
    coalesce((SELECT max(cost) FROM costs) * initial_margin / nullif(sum(initial_margin) OVER (), 0), 0) AS contribution
FROM (SELECT cpty_id, group_id, max(uncovered) AS uncovered_loss FROM members GROUP BY ALL) AS worst
JOIN $stress_margin AS margins USING (cpty_id)
