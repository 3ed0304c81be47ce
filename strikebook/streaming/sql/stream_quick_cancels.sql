-- The cancellations made within 15 minutes of trading.
SELECT DISTINCT
    event_id, deal_id, deals.instrument_id, deals.volume,
    (epoch_us(event_at) - epoch_us(traded_at)) // 1000000 AS seconds_after
FROM deal_events JOIN deals USING (deal_id)
WHERE event_kind = 'CANCEL' AND epoch_us(event_at) - epoch_us(traded_at) BETWEEN 0 AND 900000000
