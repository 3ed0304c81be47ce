-- The series records that name an ISIN, with the date of their file.
SELECT *, try_strptime(file_name[3:10], '%Y%m%d')::DATE AS file_date
FROM $parse_series_files
WHERE first_char = '|' AND isin IS NOT NULL AND regexp_full_match(file_name, 'ct[0-9]{8}\.txt') AND year(file_date) > 0
