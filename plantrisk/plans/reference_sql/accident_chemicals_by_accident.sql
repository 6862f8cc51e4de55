WITH ac AS (
  SELECT a.FacilityID AS SubmissionID, a.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
  FROM raw_accidents a
  LEFT JOIN raw_accident_chemicals c ON a.AccidentHistoryID = c.AccidentHistoryID
  LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID)
SELECT SubmissionID, AccidentHistoryID,
       string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
FROM ac GROUP BY SubmissionID, AccidentHistoryID
