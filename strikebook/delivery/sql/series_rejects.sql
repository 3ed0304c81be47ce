-- The day's series lines that yield no instrument, with the first rule that each breaks.
SELECT
    line_id,
    CASE
        WHEN parsed.file_name IS NULL THEN 'malformed'
        WHEN first_char IS DISTINCT FROM '|' THEN 'record_type'
        WHEN coalesce(current_strike, 0) = 0 THEN 'zero_strike'
        WHEN coalesce(call_put, 'F') = 'F' THEN 'not_option'
        WHEN status IS DISTINCT FROM 'A' THEN 'inactive'
        WHEN exchange_code IS DISTINCT FROM 'XHEX' THEN 'exchange'
        WHEN currency IS DISTINCT FROM 'EUR' THEN 'currency'
        WHEN product IS NULL OR product NOT IN (SELECT product FROM product_map) THEN 'unmapped_product'
        WHEN product NOT IN $filter_product_group THEN 'product_group'
        WHEN current_strike <= 1 THEN 'low_strike'
    END AS reason,
    line_text
FROM series_lines LEFT JOIN $parse_series_files AS parsed USING (line_id)
WHERE series_lines.file_name = 'ct20190927.txt' AND line_text <> '' AND NOT starts_with(line_text, '!')
    AND line_id NOT IN (
        SELECT line_id FROM $filter_series AS series JOIN product_map USING (product)
        WHERE current_strike > 1 AND product IN $filter_product_group)
