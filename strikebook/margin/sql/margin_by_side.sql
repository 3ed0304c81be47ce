-- Each counterpart's margin as buyer and as seller.
SELECT
    cpty_id, count(*) FILTER (buys) AS bought_deals, sum(if(buys, amount, 0)) AS buyer_margin,
    count(*) FILTER (NOT buys) AS sold_deals, sum(if(buys, 0, amount)) AS seller_margin, sum(amount) AS net_margin
FROM $margin_legs
GROUP BY cpty_id
