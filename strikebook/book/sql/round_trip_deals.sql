-- The deals that reverse one made between the same two parties within the hour before.
WITH paired AS (
    SELECT
        later.deal_id, later.traded_at, later.volume, earlier.deal_id AS earlier_id, earlier.volume AS bought,
        (epoch_us(later.traded_at) - epoch_us(earlier.traded_at)) // 1000000 AS seconds_apart,
        if(isfinite(later.premium - earlier.premium), later.premium - earlier.premium, NULL) AS seller_gain
    FROM deals AS later
    JOIN deals AS earlier ON earlier.instrument_id = later.instrument_id
        AND earlier.buyer_id = later.seller_id AND earlier.seller_id = later.buyer_id
    WHERE later.buyer_id <> later.seller_id AND later.volume > 0 AND earlier.volume > 0
        AND epoch_us(later.traded_at) - epoch_us(earlier.traded_at) BETWEEN 0 AND 3600000000
        AND (earlier.traded_at < later.traded_at OR earlier.deal_id < later.deal_id)
    QUALIFY row_number() OVER (PARTITION BY later.deal_id ORDER BY earlier.traded_at DESC, earlier.deal_id DESC) = 1
), counted AS (
    SELECT *, bought + volume - sum(volume) OVER (PARTITION BY earlier_id ORDER BY traded_at, deal_id) AS unreversed
    FROM paired
)
SELECT deal_id, earlier_id, seconds_apart, least(volume, unreversed)::INTEGER AS contracts, seller_gain
FROM counted
WHERE unreversed > 0
