-- The runs of file days on which a series kept its status, version, strike and size.
WITH seen AS (
    SELECT * FROM $series_sightings QUALIFY row_number() OVER (PARTITION BY isin, file_date ORDER BY line_id DESC) = 1
), file_days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS n,
        lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM seen)
), runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY isin, status, version_number, current_strike, shares_per_contract ORDER BY n) AS run
    FROM seen JOIN file_days USING (file_date)
)
SELECT
    isin, min(file_date) AS valid_from, last(next_date ORDER BY n) AS valid_to,
    status, version_number, current_strike, shares_per_contract
FROM runs
GROUP BY isin, status, version_number, current_strike, shares_per_contract, run
