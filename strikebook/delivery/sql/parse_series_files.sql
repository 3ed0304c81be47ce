-- The well-formed lines of the series files, typed.
WITH cut AS (
    SELECT line_id, file_name, list_transform(string_split(line_text, ' '), lambda x: nullif(x, '')) AS f
    FROM series_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, '!')
)
SELECT
    line_id, file_name, f[1] AS first_char, f[2] AS product, f[3] AS call_put,
    try_strptime(f[4], '%Y%m%d')::DATE AS expiry, try_cast(f[6] AS DOUBLE) AS current_strike,
    try_cast(f[7] AS INTEGER) AS strike_decimals, try_cast(f[8] AS INTEGER) AS version_number,
    f[9] AS status, f[10] AS isin, f[11] AS exchange_code, f[12] AS currency,
    try_cast(f[13] AS INTEGER) AS currency_decimal_shift, f[14] AS type_month_code,
    try_cast(f[15] AS INTEGER) AS expiration_year, try_cast(f[16] AS DOUBLE) AS original_strike,
    try_cast(f[17] AS INTEGER) AS generation_number, try_cast(f[18] AS INTEGER) AS original_strike_decimals,
    try_cast(f[19] AS DOUBLE) AS shares_per_contract, try_cast(f[20] AS DOUBLE) AS delivery_multiplier
FROM cut
WHERE len(f) = 20
    AND (f[4] IS NULL OR regexp_full_match(f[4], '[0-9]{8}') AND year(try_strptime(f[4], '%Y%m%d')) > 0)
    AND list_bool_and(list_transform(
        [f[7], f[8], f[13], f[15], f[17], f[18]],
        lambda x: x IS NULL OR regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL))
    AND list_bool_and(list_transform(
        [f[6], f[16], f[19], f[20]], lambda x: x IS NULL OR regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')))
