SELECT FacilityID AS SubmissionID, count(*) AS NumAccidents, substr(max(AccidentDate), 1, 10) AS LatestAccidentDate
FROM raw_accidents GROUP BY FacilityID
