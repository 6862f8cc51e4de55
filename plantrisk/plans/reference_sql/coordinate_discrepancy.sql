SELECT FacilityID AS SubmissionID, EPAFacilityID,
       (2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(FRS_Lat - FacilityLatDecDegs) / 2), 2)
       + cos(radians(FacilityLatDecDegs)) * cos(radians(FRS_Lat)) * pow(sin(radians(FRS_Long - FacilityLongDecDegs) / 2), 2))))) AS distance_km
FROM raw_filings WHERE FacilityLatDecDegs IS NOT NULL AND FacilityLongDecDegs IS NOT NULL
  AND FRS_Lat IS NOT NULL AND FRS_Long IS NOT NULL
