-- Realised profit, from pairing the nth single contract bought with the nth sold.
WITH singles AS (
    SELECT cpty_id, instrument_id, buys, premium, traded_at, deal_id, unnest(range(volume))
    FROM $contract_legs
    WHERE buyer_id <> seller_id AND volume > 0 AND isfinite(premium)
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY cpty_id, instrument_id, buys ORDER BY traded_at, deal_id) AS n
    FROM singles
), pairs AS (
    SELECT cpty_id, instrument_id, max(premium) FILTER (buys) AS paid, max(premium) FILTER (NOT buys) AS got
    FROM counted
    GROUP BY cpty_id, instrument_id, n
)
SELECT
    cpty_id, instrument_id, count(got - paid) AS matched_volume,
    coalesce(sum(got - paid), 0) * lot_size AS realised_profit,
    count(paid) - count(got) AS open_volume, avg(coalesce(paid, got)) FILTER (got - paid IS NULL) AS open_premium
FROM pairs JOIN instruments USING (instrument_id)
WHERE isfinite(lot_size) AND lot_size > 0
GROUP BY cpty_id, instrument_id, lot_size
