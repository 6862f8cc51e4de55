"""A tiny hand-built filing database whose expected results were worked out by hand.

All names, ids and values are invented for the tests. Facilities: A files three times (the latest
filing is not the highest id), B files twice on the same validation day (the later hour must be
ignored), C has no validation day, and one filing has no facility id.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from plantrisk.schemas import ACCIDENT_PASSTHROUGH_NAMES, RAW_SCHEMAS
from plantrisk.sources.raw import RawTables


def _rows(schema, records):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in records]


def build(spark: SparkSession) -> RawTables:
    def t(name, records):
        schema = RAW_SCHEMAS[name]
        return spark.createDataFrame(_rows(schema, records), schema)

    def filing(fid, fac, receipt, validation, reason, name, **kw):
        return dict(FacilityID=fid, EPAFacilityID=fac, ReceiptDate=receipt, CompletionCheckDate=validation,
                    RMPSubmissionReasonCode=reason, FacilityName=name, **kw)

    filings = [
        filing(1, "A", "2010-01-05 00:00:00", "2010-01-10 00:00:00", None, "Alpha Old"),
        filing(2, "A", "2015-01-05 00:00:00", "2015-01-10 00:00:00", "R01", "Alpha New",
               FacilityLatDecDegs=40.0, FacilityLongDecDegs=-75.0, FacilityZipCode="01234"),
        filing(3, "A", "2012-06-01 00:00:00", "2012-06-03 00:00:00", "X99", "Alpha Mid"),
        filing(4, "B", "2020-02-02 00:00:00", "2020-02-03 08:00:00", "R01", "Beta One",
               FacilityLatDecDegs=40.001, FacilityLongDecDegs=-75.001),
        filing(5, "B", "2020-02-01 00:00:00", "2020-02-03 17:00:00", "R01", "Beta Two"),
        filing(6, "C", "2018-03-01 00:00:00", None, None, "Gamma", DeRegistrationDate="2019-01-01 00:00:00"),
        filing(7, None, "2019-01-01 00:00:00", "2019-01-02 00:00:00", None, "Nameless"),
    ]

    def accident(aid, fid, date, time):
        return dict(AccidentHistoryID=aid, FacilityID=fid, AccidentDate=None if date is None else date + " 00:00:00",
                    AccidentTime=time, **{c: None for c in ACCIDENT_PASSTHROUGH_NAMES})

    accidents = [
        accident(10, 1, "2009-05-01", "14:30"),
        accident(11, 3, "2009-05-01", "14:45"),
        accident(12, 3, "2009-05-01", "18:00"),
        accident(13, 1, "2008-02-02", "9:30"),
        accident(14, 3, "2011-07-07", "01:00"),
        accident(15, 2, "2011-07-07", None),
        accident(16, 2, None, "10:00"),
        accident(17, 99, "2011-07-07", "10:00"),
        accident(18, 6, "2017-09-09", "23:59:59"),
    ]
    chem = lambda rid, aid, cid, q: dict(AccidentChemicalID=rid, AccidentHistoryID=aid, ChemicalID=cid, QuantityReleased=q)
    released = [chem(1, 11, 1, 2.1), chem(2, 11, 2, 2.9), chem(3, 12, 1, 2.1), chem(4, 13, 0, 5.0),
                chem(5, 15, 2, 0.4), chem(6, 15, 1, None), chem(7, 15, 77, 9.0), chem(8, 18, 1, None)]
    held = lambda rid, pid, cid, q: dict(ProcessChemicalID=rid, ProcessID=pid, ChemicalID=cid, Quantity=q)
    return RawTables(
        filings=t("raw_filings", filings),
        processes=t("raw_processes", [dict(ProcessID=p, FacilityID=f) for p, f in
                                      [(100, 2), (101, 2), (102, 4), (103, 6)]]),
        process_naics=t("raw_process_naics", [dict(ProcessID=p, NAICSCode=c) for p, c in
                                              [(100, "4452"), (100, "32531"), (101, "32531"), (102, "48-49")]]),
        process_chemicals=t("raw_process_chemicals", [
            held(1, 100, 1, 3e9), held(2, 100, 3, 50.0), held(3, 100, 2, 50.0), held(4, 101, 2, 50.0),
            held(5, 101, 0, 999.0), held(6, 102, 0, 1.0), held(7, 103, 77, 1.0)]),
        accidents=t("raw_accidents", accidents),
        accident_chemicals=t("raw_accident_chemicals", released),
        chemicals=t("lkp_chemicals", [dict(ChemicalID=i, ChemicalName=n) for i, n in
                                      [(0, "Placeholder"), (1, "Ammonia"), (2, "Chlorine"), (3, "butane")]]),
        reasons=t("lkp_reasons", [dict(LookupCode="R01", Description="Routine update")]),
        naics=t("lkp_naics", [dict(NAICS_CODE=c, NAICS_DESCRIPTION=d) for c, d in
                              [("32531", "Plant food"), ("4452", "Shops"), ("48-49", "Haulage")]]),
        naics_prior=t("lkp_naics_prior", [dict(NAICS_CODE=c, NAICS_DESCRIPTION=d) for c, d in
                                          [("32531", "Plant food"), ("48-49", "Haulage and storage"),
                                           ("9999", "Other")]]),
    )
