-- Each deal with both parties and a volume, once for its buyer and once, negated, for its seller.
SELECT
    *, $trade_date AS trade_date, unnest([buyer_id, seller_id]) AS cpty_id, unnest([true, false]) AS buys,
    unnest([volume::BIGINT, -(volume::BIGINT)]) AS contracts
FROM deals
WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND volume IS NOT NULL
