WITH lists AS (
  SELECT AccidentHistoryID, string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS chems
  FROM (SELECT c.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
        FROM raw_accident_chemicals c LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID) GROUP BY 1),
e AS (SELECT a.AccidentHistoryID AS id, a.FacilityID AS sid, f.EPAFacilityID AS fac, l.chems, (CASE WHEN regexp_matches(substr(a.AccidentDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(a.AccidentDate, 1, 10), '%Y-%m-%d') AS DATE) END) AS d
      FROM raw_accidents a LEFT JOIN raw_filings f ON f.FacilityID = a.FacilityID
      LEFT JOIN lists l ON l.AccidentHistoryID = a.AccidentHistoryID)
SELECT x.id AS id_a, y.id AS id_b, x.fac AS EPAFacilityID, CAST(abs(date_diff('day', x.d, y.d)) AS INTEGER) AS day_gap
FROM e x JOIN e y ON x.fac = y.fac AND x.chems = y.chems AND x.id < y.id AND x.sid <> y.sid
WHERE x.d IS NOT NULL AND y.d IS NOT NULL AND abs(date_diff('day', x.d, y.d)) BETWEEN 1 AND 20
