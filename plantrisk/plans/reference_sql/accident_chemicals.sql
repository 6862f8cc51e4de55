SELECT a.FacilityID AS SubmissionID, a.AccidentHistoryID, lk.ChemicalName, ac.QuantityReleased AS Quantity
FROM raw_accidents a
LEFT JOIN raw_accident_chemicals ac ON a.AccidentHistoryID = ac.AccidentHistoryID
LEFT JOIN lkp_chemicals lk ON ac.ChemicalID = lk.ChemicalID
