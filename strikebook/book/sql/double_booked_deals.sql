-- The deals that repeat an earlier-booked one.
SELECT
    deal_id, first_value(deal_id) OVER alike AS original_id, count(*) OVER alike AS copies,
    (epoch_us(booked_at) - min(epoch_us(booked_at)) OVER alike) // 1000000 AS delay_seconds
FROM deals
WINDOW alike AS (
    PARTITION BY buyer_id, seller_id, volume, instrument_id, premium, traded_at ORDER BY booked_at, deal_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY deal_id <> original_id
