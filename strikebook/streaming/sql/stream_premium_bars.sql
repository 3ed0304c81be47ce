-- The hourly premium bars once all deals have arrived.
SELECT
    instrument_id, date_trunc('hour', make_timestamp(epoch_us(traded_at))) AS hour_start,
    first(premium ORDER BY traded_at, deal_id) AS open_premium, max(premium) AS high_premium,
    min(premium) AS low_premium,
    last(premium ORDER BY traded_at, deal_id) AS close_premium, sum(volume)::BIGINT AS contracts,
    sum(volume * premium) / sum(volume) AS mean_premium
FROM deals
WHERE volume > 0 AND isfinite(premium) AND premium > 0
GROUP BY instrument_id, hour_start
