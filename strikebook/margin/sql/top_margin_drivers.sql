-- The five instruments with the largest absolute margin per counterpart.
SELECT
    cpty_id, row_number() OVER (PARTITION BY cpty_id ORDER BY abs(amount) DESC, instrument_id)::INTEGER AS place,
    instrument_id, amount, abs(amount) / sum(abs(amount)) OVER (PARTITION BY cpty_id) AS gross_share
FROM (SELECT cpty_id, instrument_id, floor(100 * sum(amount) + 0.5) / 100 AS amount FROM $margin_legs GROUP BY ALL)
WHERE amount <> 0
QUALIFY place <= 5
