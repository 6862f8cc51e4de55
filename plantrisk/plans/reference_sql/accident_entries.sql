WITH lists AS (
  SELECT AccidentHistoryID, string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
  FROM (SELECT c.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
        FROM raw_accident_chemicals c LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID)
  GROUP BY AccidentHistoryID),
entries AS (
  SELECT f.EPAFacilityID, a.FacilityID AS SubmissionID, a.AccidentHistoryID, substr(a.AccidentDate, 1, 10) AS AccidentDate,
         substr(a.AccidentTime, 1, 2) || substr(a.AccidentTime, 4, 2) AS AccidentTime, l.AccidentChemicals, a.AccidentReleaseDuration, a.NAICSCode, a.RE_Gas, a.RE_Spill, a.RE_Fire, a.RE_Explosion, a.RE_ReactiveIncident, a.RS_StorageVessel, a.RS_Piping, a.RS_ProcessVessel, a.RS_TransferHose, a.RS_Valve, a.RS_Pump, a.RS_Joint, a.OtherReleaseSource, a.WindSpeed, a.WindSpeedUnitCode, a.WindDirection, a.Temperature, a.StabilityClass, a.Precipitation, a.WeatherUnknown, a.DeathsWorkers, a.DeathsPublicResponders, a.DeathsPublic, a.InjuriesWorkers, a.InjuriesPublicResponders, a.InjuriesPublic, a.OnsitePropertyDamage, a.OffsiteDeaths, a.Hospitalization, a.MedicalTreatment, a.Evacuated, a.ShelteredInPlace, a.OffsitePropertyDamage, a.ED_Kills, a.ED_MinorDefoliation, a.ED_WaterContamination, a.ED_SoilContamination, a.ED_Other, a.InitiatingEvent, a.CF_EquipmentFailure, a.CF_HumanError, a.CF_ImproperProcedure, a.CF_Overpressurization, a.CF_UpsetCondition, a.CF_BypassCondition, a.CF_Maintenance, a.CF_ProcessDesignFailure, a.CF_UnsuitableEquipment, a.CF_UnusualWeather, a.CF_ManagementError, a.CF_Other, a.OffsiteRespondersNotify, a.CI_ImprovedEquipment, a.CI_RevisedMaintenance, a.CI_RevisedTraining, a.CI_RevisedOpProcedures, a.CI_NewProcessControls, a.CI_NewMitigationSystems, a.CI_RevisedERPlan, a.CI_ChangedProcess, a.CI_ReducedInventory, a.CI_None, a.CI_OtherType, a.CBI_Flag,
         substr(f.CompletionCheckDate, 1, 10) AS _vd, substr(f.ReceiptDate, 1, 10) AS _rd
  FROM raw_accidents a LEFT JOIN lists l ON l.AccidentHistoryID = a.AccidentHistoryID
  LEFT JOIN raw_filings f ON f.FacilityID = a.FacilityID)
SELECT * EXCLUDE (_vd, _rd) FROM entries
