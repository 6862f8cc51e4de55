WITH RECURSIVE latest AS (
    SELECT * FROM raw_filings WHERE EPAFacilityID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY EPAFacilityID ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) = 1
), reports AS (
    SELECT f.EPAFacilityID FROM raw_accidents a JOIN raw_filings f USING (FacilityID) WHERE a.AccidentDate IS NOT NULL AND f.EPAFacilityID IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY f.EPAFacilityID, substr(a.AccidentDate, 1, 10)
                         ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, f.FacilityID DESC) = 1
), points AS (
    SELECT EPAFacilityID AS id, count(*) AS accidents, radians(any_value(FacilityLatDecDegs)) AS lat, radians(any_value(FacilityLongDecDegs)) AS lng
    FROM latest JOIN reports USING (EPAFacilityID)
    WHERE abs(FacilityLatDecDegs) <= 90 AND abs(FacilityLongDecDegs) <= 180 AND NOT (FacilityLatDecDegs = 0 AND FacilityLongDecDegs = 0) GROUP BY 1
), near AS (
    SELECT a.id AS a, b.id AS b, b.accidents,
           2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) AS km
    FROM points a JOIN points b ON abs(a.lat - b.lat) < 0.002 WHERE km <= 10
), core AS (
    SELECT a AS id FROM near GROUP BY a HAVING sum(accidents) >= 5
), reached(id, other) AS (
    SELECT id, id FROM core
    UNION SELECT r.id, n.b FROM reached r JOIN near n ON n.a = r.other JOIN core c ON c.id = n.b
), spots AS (
    SELECT id, min(other) AS hot_spot FROM reached GROUP BY id
), joined AS (
    SELECT n.a AS id, s.hot_spot, n.a IN (SELECT id FROM core) AS core
    FROM near n JOIN spots s ON s.id = n.b
    QUALIFY row_number() OVER (PARTITION BY n.a ORDER BY n.a <> n.b, n.km, n.b) = 1
)
SELECT id AS EPAFacilityID, hot_spot, core, accidents FROM joined JOIN points USING (id)
