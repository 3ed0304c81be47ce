-- Per instrument, the sets of counterparts that deals link.
WITH RECURSIVE links AS (
    SELECT DISTINCT instrument_id, unnest([buyer_id, seller_id]) AS near, unnest([seller_id, buyer_id]) AS far
    FROM deals
    WHERE buyer_id <> seller_id AND volume <> 0
), reach AS (
    SELECT instrument_id, near AS origin, near FROM links GROUP BY ALL HAVING near < min(far)
    UNION
    SELECT instrument_id, origin, far FROM reach JOIN links USING (instrument_id, near) WHERE far > origin
)
SELECT *, count(*) OVER (PARTITION BY instrument_id, circle_id) AS circle_size
FROM (SELECT instrument_id, near AS cpty_id, min(origin) AS circle_id FROM reach GROUP BY ALL)
