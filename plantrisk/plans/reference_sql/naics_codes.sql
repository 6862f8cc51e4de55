SELECT NAICS_CODE AS NAICSCode, NAICS_DESCRIPTION AS Description FROM lkp_naics
