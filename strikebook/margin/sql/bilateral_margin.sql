-- One net payment per pair of counterparts.
SELECT payer_id, receiver_id, floor(100 * sum(owed) + 0.5) / 100 AS amount, count(*) AS deal_count
FROM (
    SELECT
        unnest([seller_id, buyer_id]) AS payer_id, unnest([buyer_id, seller_id]) AS receiver_id,
        unnest([position_change, -position_change]) AS owed
    FROM $deal_position_changes
    WHERE buyer_id <> seller_id
)
GROUP BY payer_id, receiver_id
HAVING amount > 0
