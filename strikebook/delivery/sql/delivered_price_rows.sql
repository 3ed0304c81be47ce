-- The rows of the price files that belong to the day's delivery.
SELECT * FROM $parse_price_files WHERE file_name = equity || '-2019-03-26-2019-09-27.csv'
