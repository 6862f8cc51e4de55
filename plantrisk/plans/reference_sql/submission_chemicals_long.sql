SELECT c.ProcessChemicalID, c.ProcessID, p.FacilityID AS SubmissionID, f.EPAFacilityID, c.ChemicalID,
       lk.ChemicalName, c.Quantity
FROM raw_process_chemicals c LEFT JOIN raw_processes p ON p.ProcessID = c.ProcessID
LEFT JOIN raw_filings f ON f.FacilityID = p.FacilityID LEFT JOIN lkp_chemicals lk ON lk.ChemicalID = c.ChemicalID
