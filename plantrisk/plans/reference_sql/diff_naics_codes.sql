SELECT CASE WHEN o.NAICS_CODE IS NULL THEN 'added' WHEN n.NAICS_CODE IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       coalesce(n.NAICS_CODE, o.NAICS_CODE) AS NAICSCode, o.NAICS_DESCRIPTION AS old_description, n.NAICS_DESCRIPTION AS new_description
FROM lkp_naics_prior o FULL OUTER JOIN lkp_naics n ON o.NAICS_CODE = n.NAICS_CODE
WHERE o.NAICS_CODE IS NULL OR n.NAICS_CODE IS NULL OR o.NAICS_DESCRIPTION IS DISTINCT FROM n.NAICS_DESCRIPTION
