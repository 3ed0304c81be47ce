-- Each instrument's traded volume and open contracts on every day that it traded.
WITH legs AS $contract_legs, traded AS (
    SELECT instrument_id, trade_date, sum(volume)::BIGINT AS traded_volume FROM legs WHERE buys GROUP BY ALL
), held AS (
    SELECT traded.*, cpty_id, sum(contracts) AS net
    FROM traded JOIN legs ON legs.instrument_id = traded.instrument_id AND legs.trade_date <= traded.trade_date
    GROUP BY ALL
)
SELECT instrument_id, trade_date, traded_volume, sum(greatest(net, 0))::BIGINT AS open_interest,
    count(*) FILTER (net <> 0) AS holders
FROM held
GROUP BY ALL
