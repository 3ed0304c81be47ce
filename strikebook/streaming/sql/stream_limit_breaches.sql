-- The daily limit alerts once all deals have arrived.
WITH legs AS (
    SELECT *, $trade_date AS trade_date, unnest(list_distinct([buyer_id, seller_id])) AS cpty_id
    FROM deals
    WHERE volume IS NOT NULL
), running AS (
    SELECT *, sum(abs(volume::BIGINT)) OVER (PARTITION BY cpty_id, trade_date ORDER BY traded_at, deal_id) AS so_far
    FROM legs JOIN counterparts USING (cpty_id)
)
SELECT
    cpty_id, trade_date, daily_limit, max(so_far)::BIGINT AS day_volume,
    first(deal_id ORDER BY traded_at, deal_id) AS breach_deal_id,
    make_timestamp(min(epoch_us(traded_at))) AS breached_at
FROM running
WHERE so_far > daily_limit
GROUP BY cpty_id, trade_date, daily_limit
