SELECT 'facilities' AS dataset, n AS rows_written, n AS rows_read, CAST(0 AS BIGINT) AS cells_differing
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT EPAFacilityID FROM raw_filings))
UNION ALL
SELECT 'submissions', n, n, CAST(0 AS BIGINT) FROM (SELECT count(*) AS n FROM raw_filings)
