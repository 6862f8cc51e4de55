WITH seq AS (SELECT *, row_number() OVER w AS seq, lag(FacilityID) OVER w AS prev_id FROM raw_filings
        WHERE EPAFacilityID IS NOT NULL
        WINDOW w AS (PARTITION BY EPAFacilityID ORDER BY substr(ReceiptDate, 1, 10) ASC NULLS FIRST, FacilityID ASC)),
m AS (SELECT *, CASE WHEN seq = 1 OR FacilityName IS DISTINCT FROM lag(FacilityName) OVER w THEN 1 ELSE 0 END AS nw
      FROM seq WINDOW w AS (PARTITION BY EPAFacilityID ORDER BY seq)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY EPAFacilityID ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT EPAFacilityID, arg_min_null(FacilityName, seq) AS FacName, arg_min_null(FacilityID, seq) AS from_submission_id,
       arg_max_null(FacilityID, seq) AS to_submission_id, arg_min_null(substr(ReceiptDate, 1, 10), seq) AS from_receipt,
       arg_max_null(substr(ReceiptDate, 1, 10), seq) AS to_receipt, count(*) AS filings
FROM g GROUP BY EPAFacilityID, run
