SELECT 'raw_filings' AS "table", count(*) AS rows FROM raw_filings
UNION ALL SELECT 'raw_processes' AS "table", count(*) AS rows FROM raw_processes
UNION ALL SELECT 'raw_process_naics' AS "table", count(*) AS rows FROM raw_process_naics
UNION ALL SELECT 'raw_process_chemicals' AS "table", count(*) AS rows FROM raw_process_chemicals
UNION ALL SELECT 'raw_accidents' AS "table", count(*) AS rows FROM raw_accidents
UNION ALL SELECT 'raw_accident_chemicals' AS "table", count(*) AS rows FROM raw_accident_chemicals
UNION ALL SELECT 'lkp_chemicals' AS "table", count(*) AS rows FROM lkp_chemicals
UNION ALL SELECT 'lkp_reasons' AS "table", count(*) AS rows FROM lkp_reasons
UNION ALL SELECT 'lkp_naics' AS "table", count(*) AS rows FROM lkp_naics
UNION ALL SELECT 'lkp_naics_prior' AS "table", count(*) AS rows FROM lkp_naics_prior
