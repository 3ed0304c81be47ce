-- Each product's standing in the series file, the product map and the vendor codes.
WITH series AS (
    SELECT product, count(*) AS n FROM $parse_series_files WHERE file_name = 'ct20190927.txt' GROUP BY product
), codes AS (
    SELECT product_id AS product, count(*) AS n, count(*) FILTER (legal_product_group = 'SINGLE STOCK OPTIONS') AS ours
    FROM vendor_codes GROUP BY product_id
)
SELECT
    product, coalesce(series.n, 0) AS series_count, file_prefix AS underlying, coalesce(codes.n, 0) AS code_rows,
    coalesce(ours, 0) AS option_code_rows,
    CASE
        WHEN series.n IS NULL THEN 'no_series' WHEN file_prefix IS NULL THEN 'unmapped'
        WHEN codes.n IS NULL THEN 'no_code' WHEN ours = 0 THEN 'other_group' WHEN ours > 1 THEN 'repeated_code'
        ELSE 'ok'
    END AS finding
FROM series FULL JOIN product_map USING (product) FULL JOIN codes USING (product)
WHERE product IS NOT NULL
