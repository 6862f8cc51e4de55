WITH r AS (
  SELECT a.*, f.EPAFacilityID, substr(a.AccidentDate, 1, 10) AS ad,
         substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID
  WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
s AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, ad
        ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rk FROM r) WHERE rk = 1),
causes AS (UNPIVOT (SELECT AccidentHistoryID, COLUMNS('^CF_') FROM s) ON
  CF_EquipmentFailure, CF_HumanError, CF_ImproperProcedure, CF_Overpressurization,
  CF_UpsetCondition, CF_BypassCondition, CF_Maintenance, CF_ProcessDesignFailure,
  CF_UnsuitableEquipment, CF_UnusualWeather, CF_ManagementError
  INTO NAME factor VALUE flag),
remedies AS (UNPIVOT (SELECT AccidentHistoryID, COLUMNS('^CI_') FROM s) ON
  CI_ImprovedEquipment, CI_RevisedMaintenance, CI_RevisedTraining, CI_RevisedOpProcedures,
  CI_NewProcessControls, CI_NewMitigationSystems, CI_RevisedERPlan, CI_ChangedProcess,
  CI_ReducedInventory, CI_None
  INTO NAME change VALUE flag),
factors AS (SELECT unnest([
  'CF_EquipmentFailure', 'CF_HumanError', 'CF_ImproperProcedure', 'CF_Overpressurization',
  'CF_UpsetCondition', 'CF_BypassCondition', 'CF_Maintenance', 'CF_ProcessDesignFailure',
  'CF_UnsuitableEquipment', 'CF_UnusualWeather', 'CF_ManagementError']) AS factor),
changes AS (SELECT unnest([
  'CI_ImprovedEquipment', 'CI_RevisedMaintenance', 'CI_RevisedTraining', 'CI_RevisedOpProcedures',
  'CI_NewProcessControls', 'CI_NewMitigationSystems', 'CI_RevisedERPlan', 'CI_ChangedProcess',
  'CI_ReducedInventory', 'CI_None']) AS change),
totals AS (SELECT factor, count(*) AS n FROM causes WHERE flag = 'Y' GROUP BY 1),
both_set AS (SELECT factor, change, count(*) AS n FROM causes c JOIN remedies m ON m.AccidentHistoryID = c.AccidentHistoryID
             WHERE c.flag = 'Y' AND m.flag = 'Y' GROUP BY 1, 2)
SELECT f.factor, c.change, coalesce(t.n, 0) AS factor_accidents, coalesce(b.n, 0) AS accidents,
       CASE WHEN t.n > 0 THEN coalesce(b.n, 0) / CAST(t.n AS DOUBLE) END AS share
FROM factors f CROSS JOIN changes c LEFT JOIN totals t ON t.factor = f.factor
LEFT JOIN both_set b ON b.factor = f.factor AND b.change = c.change
