-- Net and gross margin per ultimate parent.
SELECT
    coalesce(head, cpty_id) AS group_id, count(*) AS member_count, sum(net.net_margin) AS net_margin,
    sum(abs(net.net_margin)) AS gross_margin
FROM $net_margin AS net LEFT JOIN $ultimate_parents AS heads USING (cpty_id)
GROUP BY group_id
