-- Each counterpart's position in each instrument.
SELECT
    cpty_id, instrument_id, sum(if(buys, volume, 0))::BIGINT AS bought, sum(if(buys, 0, volume))::BIGINT AS sold,
    bought - sold AS net_volume, make_timestamp(max(epoch_us(traded_at))) AS last_traded_at
FROM $contract_legs
GROUP BY cpty_id, instrument_id
