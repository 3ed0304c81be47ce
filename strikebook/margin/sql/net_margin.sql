-- Each counterpart's unrounded margin.
SELECT cpty_id, sum(amount) AS net_margin, count(*) AS leg_count FROM $margin_legs GROUP BY cpty_id
