SELECT p.FacilityID AS SubmissionID,
       string_agg(DISTINCT n.NAICSCode, ' • ' ORDER BY n.NAICSCode) AS NAICSCodes
FROM raw_processes p LEFT JOIN raw_process_naics n ON n.ProcessID = p.ProcessID
GROUP BY p.FacilityID
