-- The open positions once the whole change feed has arrived.
SELECT cpty_id, instrument_id, sum(contracts)::BIGINT AS net_volume
FROM (
    SELECT instrument_id, unnest([buyer_id, seller_id]) AS cpty_id,
        unnest([volume::BIGINT, -(volume::BIGINT)]) AS contracts
    FROM $apply_deal_events
    WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND instrument_id IS NOT NULL
)
GROUP BY cpty_id, instrument_id
HAVING net_volume <> 0
