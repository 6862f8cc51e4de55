"""Declared schemas of the raw filing tables and the column layout of the outputs.

Raw types are declared, never inferred: identifiers and counts are 64-bit integers, quantities,
coordinates and damages are doubles, and every code, ZIP, FIPS, date and flag is text (dates stay
unparsed so malformed values survive and ISO text sorts correctly).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILINGS = _struct([
    ("FacilityID", L), ("EPAFacilityID", S), ("ReceiptDate", S), ("CompletionCheckDate", S),
    ("DeRegistrationDate", S), ("DeRegistrationEffectiveDate", S), ("SubmissionType", S),
    ("RMPSubmissionReasonCode", S), ("FacilityName", S), ("FacilityLatDecDegs", D),
    ("FacilityLongDecDegs", D), ("FRS_Lat", D), ("FRS_Long", D), ("FTE", L),
    ("ParentCompanyName", S), ("Company2Name", S), ("OperatorName", S), ("FacilityStr1", S),
    ("FacilityStr2", S), ("FacilityCity", S), ("FacilityState", S), ("FacilityZipCode", S),
    ("FacilityCountyFIPS", S),
])

PROCESSES = _struct([("ProcessID", L), ("FacilityID", L)])
PROCESS_NAICS = _struct([("ProcessID", L), ("NAICSCode", S)])
PROCESS_CHEMICALS = _struct([
    ("ProcessChemicalID", L), ("ProcessID", L), ("ChemicalID", L), ("Quantity", D),
])

# The 66 accident columns that the accident outputs pass through unchanged, in output order.
ACCIDENT_PASSTHROUGH: list[tuple[str, T.DataType]] = [
    ("AccidentReleaseDuration", S), ("NAICSCode", S),
    ("RE_Gas", S), ("RE_Spill", S), ("RE_Fire", S), ("RE_Explosion", S), ("RE_ReactiveIncident", S),
    ("RS_StorageVessel", S), ("RS_Piping", S), ("RS_ProcessVessel", S), ("RS_TransferHose", S),
    ("RS_Valve", S), ("RS_Pump", S), ("RS_Joint", S), ("OtherReleaseSource", S),
    ("WindSpeed", D), ("WindSpeedUnitCode", S), ("WindDirection", S), ("Temperature", D),
    ("StabilityClass", S), ("Precipitation", S), ("WeatherUnknown", S),
    ("DeathsWorkers", L), ("DeathsPublicResponders", L), ("DeathsPublic", L),
    ("InjuriesWorkers", L), ("InjuriesPublicResponders", L), ("InjuriesPublic", L),
    ("OnsitePropertyDamage", D),
    ("OffsiteDeaths", L), ("Hospitalization", L), ("MedicalTreatment", L), ("Evacuated", L),
    ("ShelteredInPlace", L), ("OffsitePropertyDamage", D),
    ("ED_Kills", S), ("ED_MinorDefoliation", S), ("ED_WaterContamination", S),
    ("ED_SoilContamination", S), ("ED_Other", S),
    ("InitiatingEvent", S),
    ("CF_EquipmentFailure", S), ("CF_HumanError", S), ("CF_ImproperProcedure", S),
    ("CF_Overpressurization", S), ("CF_UpsetCondition", S), ("CF_BypassCondition", S),
    ("CF_Maintenance", S), ("CF_ProcessDesignFailure", S), ("CF_UnsuitableEquipment", S),
    ("CF_UnusualWeather", S), ("CF_ManagementError", S), ("CF_Other", S),
    ("OffsiteRespondersNotify", S),
    ("CI_ImprovedEquipment", S), ("CI_RevisedMaintenance", S), ("CI_RevisedTraining", S),
    ("CI_RevisedOpProcedures", S), ("CI_NewProcessControls", S), ("CI_NewMitigationSystems", S),
    ("CI_RevisedERPlan", S), ("CI_ChangedProcess", S), ("CI_ReducedInventory", S), ("CI_None", S),
    ("CI_OtherType", S), ("CBI_Flag", S),
]
ACCIDENT_PASSTHROUGH_NAMES = [name for name, _ in ACCIDENT_PASSTHROUGH]

ACCIDENTS = _struct(
    [("AccidentHistoryID", L), ("FacilityID", L), ("AccidentDate", S), ("AccidentTime", S)]
    + ACCIDENT_PASSTHROUGH
)
ACCIDENT_CHEMICALS = _struct([
    ("AccidentChemicalID", L), ("AccidentHistoryID", L), ("ChemicalID", L), ("QuantityReleased", D),
])
CHEMICALS = _struct([("ChemicalID", L), ("ChemicalName", S)])
REASONS = _struct([("LookupCode", S), ("Description", S)])
NAICS = _struct([("NAICS_CODE", S), ("NAICS_DESCRIPTION", S)])

# Table name in the lake -> declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_filings": FILINGS,
    "raw_processes": PROCESSES,
    "raw_process_naics": PROCESS_NAICS,
    "raw_process_chemicals": PROCESS_CHEMICALS,
    "raw_accidents": ACCIDENTS,
    "raw_accident_chemicals": ACCIDENT_CHEMICALS,
    "lkp_chemicals": CHEMICALS,
    "lkp_reasons": REASONS,
    "lkp_naics": NAICS,
    "lkp_naics_prior": NAICS,
}

# Lookup tables whose first column must be unique before a release is built.
LOOKUP_KEYS = {"lkp_chemicals": "ChemicalID", "lkp_reasons": "LookupCode", "lkp_naics": "NAICS_CODE"}

# Published outputs: file name in a release folder -> diff key.
RELEASE_KEYS = {
    "facilities": "EPAFacilityID",
    "submissions": "SubmissionID",
    "accidents": "AccidentHistoryID",
    "accidents-with-duplicates": "AccidentHistoryID",
    "naics-codes": "NAICSCode",
}
