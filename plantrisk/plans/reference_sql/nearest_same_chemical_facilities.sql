WITH latest AS (
    SELECT * FROM raw_filings WHERE EPAFacilityID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY EPAFacilityID ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) = 1
), holders AS (
    SELECT DISTINCT EPAFacilityID, ChemicalID, radians(FacilityLatDecDegs) AS lat, radians(FacilityLongDecDegs) AS lng
    FROM latest JOIN raw_processes USING (FacilityID) JOIN raw_process_chemicals USING (ProcessID) JOIN lkp_chemicals USING (ChemicalID)
    WHERE ChemicalID <> 0 AND abs(FacilityLatDecDegs) <= 90 AND abs(FacilityLongDecDegs) <= 180 AND NOT (FacilityLatDecDegs = 0 AND FacilityLongDecDegs = 0)
), pairs AS (
    SELECT a.EPAFacilityID, a.ChemicalID, b.EPAFacilityID AS neighbour,
           2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) AS km
    FROM holders a JOIN holders b ON a.ChemicalID = b.ChemicalID AND a.EPAFacilityID <> b.EPAFacilityID
)
SELECT EPAFacilityID, ChemicalID, CAST(row_number() OVER (PARTITION BY EPAFacilityID, ChemicalID ORDER BY km, neighbour) AS INT) AS rank, neighbour, km AS distance_km
FROM pairs QUALIFY rank <= 3
