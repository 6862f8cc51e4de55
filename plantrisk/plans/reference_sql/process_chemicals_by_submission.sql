WITH pc AS (
  SELECT p.FacilityID AS SubmissionID, lk.ChemicalName, c.Quantity
  FROM raw_processes p
  JOIN raw_process_chemicals c ON c.ProcessID = p.ProcessID
  JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID
  WHERE lk.ChemicalID <> 0)
SELECT SubmissionID,
       string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS Chemicals
FROM pc GROUP BY SubmissionID
