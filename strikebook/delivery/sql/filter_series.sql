-- The day's active option series on our exchange.
SELECT * FROM $parse_series_files
WHERE file_name = 'ct20190927.txt' AND first_char = '|' AND current_strike <> 0 AND call_put <> 'F'
    AND status = 'A' AND exchange_code = 'XHEX' AND currency = 'EUR'
