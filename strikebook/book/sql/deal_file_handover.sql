-- The control totals of the deals that are fit for hand-over.
SELECT
    underlying, count(*) AS deal_count, sum(volume)::BIGINT AS contracts,
    sum(volume * lot_size * strike) AS strike_value,
    min(expiry) AS first_expiry, max(expiry) AS last_expiry
FROM $complete_deals
GROUP BY underlying
