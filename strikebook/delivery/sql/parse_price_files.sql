-- The well-formed lines of the price files, typed and tagged with their equity.
WITH cut AS (
    SELECT line_id, file_name, list_transform(string_split(line_text, ';'), lambda x: nullif(x, '')) AS f
    FROM price_lines
    WHERE regexp_full_match(file_name, '(?s).+(-[0-9]{4}-[0-9]{2}-[0-9]{2}){2}\.csv')
)
SELECT
    line_id, file_name, left(file_name, -26) AS equity, try_cast(f[1] AS DATE) AS price_date,
    try_cast(f[2] AS DOUBLE) AS bid, try_cast(f[3] AS DOUBLE) AS ask, try_cast(f[4] AS DOUBLE) AS open_price,
    try_cast(f[5] AS DOUBLE) AS high_price, try_cast(f[6] AS DOUBLE) AS low_price,
    try_cast(f[7] AS DOUBLE) AS close_price, try_cast(f[8] AS DOUBLE) AS average_price,
    try_cast(f[9] AS BIGINT) AS total_volume, try_cast(f[10] AS DOUBLE) AS turnover,
    try_cast(f[11] AS INTEGER) AS trades
FROM cut
WHERE len(f) = 12
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(price_date) > 0
    AND (f[9] IS NULL OR regexp_full_match(f[9], '-?[0-9]+') AND total_volume IS NOT NULL)
    AND (f[11] IS NULL OR regexp_full_match(f[11], '-?[0-9]+') AND trades IS NOT NULL)
    AND list_bool_and(list_transform(
        f[2:8] || [f[10]], lambda x: x IS NULL OR regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')))
