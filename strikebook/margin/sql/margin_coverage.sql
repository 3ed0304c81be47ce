-- How many of each counterpart's legs its margin call covers.
SELECT
    cpty_id, count(*) AS leg_count, count(*) - count(reason) AS valued_legs,
    count(*) FILTER (reason IN ('expired', 'no_value')) AS nan_legs, margin_call,
    if(nan_legs > 0, 0, margin_call) AS unguarded_call
FROM (SELECT deal_id, unnest([buyer_id, seller_id]) AS cpty_id FROM deals) AS legs
LEFT JOIN $unvalued_deals AS unvalued USING (deal_id)
LEFT JOIN $rounded_margin AS calls USING (cpty_id)
WHERE cpty_id IS NOT NULL
GROUP BY cpty_id, margin_call
