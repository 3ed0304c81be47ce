-- How the written contracts on each underlying are shared among the writers.
WITH written AS (
    SELECT underlying, cpty_id, -sum(net_volume) AS short, short / sum(short) OVER (PARTITION BY underlying) AS fraction
    FROM $net_positions AS positions JOIN instruments USING (instrument_id)
    WHERE net_volume < 0 AND expiry >= DATE '2019-09-27'
    GROUP BY underlying, cpty_id
)
SELECT
    underlying, count(*) AS writers, sum(short)::BIGINT AS short_volume,
    first(cpty_id ORDER BY short DESC, cpty_id) AS top_writer_id, max(fraction) AS top_share,
    sum(fraction * fraction) AS herfindahl
FROM written
GROUP BY underlying
