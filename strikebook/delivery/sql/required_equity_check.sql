-- The state of the price file of every equity in the product map.
WITH dates AS (
    SELECT equity, list(DISTINCT price_date) AS days FROM $delivered_price_rows
    WHERE close_price > 0 AND price_date <= DATE '2019-09-27'
    GROUP BY equity
), findings AS (
    SELECT
        equity, coalesce(len(days), 0) AS close_count,
        (SELECT count(*) FROM $build_instruments WHERE underlying = equity) AS instrument_count,
        CASE
            WHEN equity || '-2019-03-26-2019-09-27.csv' NOT IN (SELECT file_name FROM price_lines) THEN 'no_file'
            WHEN days IS NULL THEN 'no_closes'
            WHEN NOT list_contains(days, DATE '2019-09-27') THEN 'today_missing'
            WHEN NOT list_contains(days, DATE '2019-09-26') THEN 'yesterday_missing'
            WHEN len(days) < 100 THEN 'short_history'
            ELSE 'ok'
        END AS finding
    FROM (SELECT DISTINCT file_prefix AS equity FROM product_map) AS required LEFT JOIN dates USING (equity)
)
SELECT *, bool_and(finding <> 'no_file') OVER () AS may_run FROM findings
