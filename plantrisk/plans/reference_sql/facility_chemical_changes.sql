WITH seq AS (SELECT *, row_number() OVER w AS seq, lag(FacilityID) OVER w AS prev_id FROM raw_filings
        WHERE EPAFacilityID IS NOT NULL
        WINDOW w AS (PARTITION BY EPAFacilityID ORDER BY substr(ReceiptDate, 1, 10) ASC NULLS FIRST, FacilityID ASC)), held AS (SELECT DISTINCT p.FacilityID AS sid, c.ChemicalID FROM raw_processes p
        JOIN raw_process_chemicals c ON c.ProcessID = p.ProcessID JOIN lkp_chemicals lk ON lk.ChemicalID = c.ChemicalID
        WHERE c.ChemicalID <> 0),
st AS (SELECT FacilityID AS sid, EPAFacilityID, prev_id FROM seq WHERE prev_id IS NOT NULL)
SELECT st.sid AS SubmissionID, st.EPAFacilityID, st.prev_id AS prev_submission_id, 'added' AS change, h.ChemicalID
FROM st JOIN held h ON h.sid = st.sid
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.sid = st.prev_id AND o.ChemicalID = h.ChemicalID)
UNION ALL
SELECT st.sid, st.EPAFacilityID, st.prev_id, 'dropped', h.ChemicalID
FROM st JOIN held h ON h.sid = st.prev_id
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.sid = st.sid AND o.ChemicalID = h.ChemicalID)
