WITH s AS (SELECT FacilityID, substr(max(AccidentDate), 1, 10) AS LatestAccidentDate FROM raw_accidents GROUP BY FacilityID)
SELECT f.EPAFacilityID, CAST(1 AS INTEGER) AS HasAccident, max(s.LatestAccidentDate) AS LatestAccidentDate
FROM s LEFT JOIN raw_filings f ON f.FacilityID = s.FacilityID
GROUP BY f.EPAFacilityID
