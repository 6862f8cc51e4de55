WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1 AND EPAFacilityID IS NOT NULL),
p AS (SELECT EPAFacilityID AS id, FacilityLatDecDegs AS lat, FacilityLongDecDegs AS lng FROM lf
      WHERE FacilityLatDecDegs IS NOT NULL AND FacilityLongDecDegs IS NOT NULL
        AND NOT (FacilityLatDecDegs = 0 AND FacilityLongDecDegs = 0)),
d AS (SELECT a.id AS facility_a, b.id AS facility_b, (2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))))) AS distance_km
      FROM p a JOIN p b ON a.id < b.id)
SELECT * FROM d WHERE distance_km <= 1.0
