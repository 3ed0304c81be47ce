-- Each valued deal once for its buyer and once, negated, for its seller.
SELECT
    deal_id, instrument_id, unnest([buyer_id, seller_id]) AS cpty_id, unnest([true, false]) AS buys,
    unnest([position_change, -position_change]) AS amount
FROM $deal_position_changes
