-- The deal book after the change feed.
WITH winners AS (
    SELECT * FROM deal_events
    WHERE event_kind IN ('NEW', 'AMEND', 'CANCEL')
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT deal_id, buyer_id, seller_id, volume, instrument_id, 'kept' AS outcome, NULL::BIGINT AS last_event_id
FROM deals ANTI JOIN winners USING (deal_id)
UNION ALL
SELECT
    deal_id, buyer_id, seller_id, volume, instrument_id,
    if(deal_id IN (SELECT deal_id FROM deals), 'updated', 'inserted'), event_id
FROM winners
WHERE event_kind <> 'CANCEL'
