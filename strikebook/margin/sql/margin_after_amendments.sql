-- Each counterpart's margin before and after the change feed.
WITH amended AS (
    SELECT book.*, if(outcome = 'kept', deals.lot_size, instruments.lot_size) AS lot_size
    FROM $apply_deal_events AS book LEFT JOIN instruments USING (instrument_id) LEFT JOIN deals USING (deal_id)
), later AS (
    WITH deals AS (SELECT * FROM amended) SELECT * FROM $net_margin
)
SELECT
    cpty_id, coalesce(earlier.net_margin, 0) AS margin_before, coalesce(later.net_margin, 0) AS margin_after,
    margin_after - margin_before AS adjustment
FROM $net_margin AS earlier FULL JOIN later USING (cpty_id)
