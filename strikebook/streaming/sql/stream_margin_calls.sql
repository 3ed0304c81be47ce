-- Each counterpart's net margin once all deals have arrived.
SELECT cpty_id, count(*) AS leg_count, sum(amount) AS net_margin,
    make_timestamp(max(epoch_us(booked_at))) AS last_booked_at
FROM $margin_legs AS legs JOIN deals USING (deal_id)
GROUP BY cpty_id
