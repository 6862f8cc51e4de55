"""Overdue-filing alerts: the rule by hand, and a stream whose late filings withdraw and resolve alerts."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pandas as pd

from plantrisk.schemas import FILINGS
from plantrisk.streaming.alerts import EPOCH, _update, alerts_of, due_day, overdue_alerts, watch_overdue_filings


def days(text: str) -> int:
    return (date.fromisoformat(text) - EPOCH).days


def test_due_days_and_alerts():
    assert due_day(days("2012-02-29")) == days("2017-02-28") and due_day(days("2011-03-01")) == days("2016-03-01")
    filed = {days("2000-01-01"): False, days("2006-01-01"): False, days("2011-01-01"): True}
    assert alerts_of(filed, days("2020-01-01")) == [("2000-01-01", "2005-01-01", "2006-01-01")]
    assert alerts_of({days("2000-01-01"): False}, days("2005-01-01")) == []  # not before the clock
    assert alerts_of({days("2000-01-01"): False}, days("2005-01-02")) == [("2000-01-01", "2005-01-01", None)]


def test_late_filings_correct_alerts(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / x) for x in ("in", "table", "checkpoint"))

    def arrive(*filings: tuple) -> set[tuple]:
        rows = [{"FacilityID": i, "EPAFacilityID": f, "ReceiptDate": day, "DeRegistrationDate": ended} for i, (f, day, ended) in enumerate(filings)]
        spark.createDataFrame([tuple(r.get(c) for c in FILINGS.names) for r in rows], FILINGS).write.mode("append").parquet(source)
        watch_overdue_filings(spark, source, table, checkpoint)  # a new query on the same checkpoint each time
        return {tuple(r) for r in overdue_alerts(spark, table).collect()}

    a, b = ("A", "2001-01-01", "2006-01-01"), ("B", "2002-05-05", "2007-05-05")
    assert arrive(("A", "2001-01-01 10:00:00", None), ("B", "2002-05-05", None), (None, "1999-01-01", None), ("C", "01/02/1999", None)) == set()
    # Another facility moves the clock beyond both due days.
    assert arrive(("C", "2010-01-01", None)) == {(*a, None), (*b, None)}
    # One alert is resolved by a later filing, the other withdrawn by one that came in time.
    assert arrive(("A", "2008-01-01", None), ("B", "2005-01-01", "2005-02-02")) == {(*a, "2008-01-01")}
    assert arrive(("A", "2001-01-01", None)) == {(*a, "2008-01-01")}


def test_one_call_updates_many_facilities():
    state = SimpleNamespace(exists=False, getCurrentWatermarkMs=lambda: days("2010-01-01") * 86_400_000, timer=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    state.setTimeoutTimestamp = lambda ms: vars(state).update(timer=ms // 86_400_000)

    def told(*filings: tuple[str, str]) -> set[tuple]:
        rows = pd.DataFrame([(f, days(d), False) for f, d in filings], columns=["EPAFacilityID", "filed", "ended"])
        return {tuple(r) for out in _update((0,), iter([rows] if filings else []), state) for r in out.itertuples(index=False)}

    assert told(("A", "2001-01-01"), ("B", "2007-01-01"), ("C", "2008-01-01")) == {("A", "2001-01-01", "2006-01-01", None)}
    assert state.timer == days("2012-01-01")  # the next filing to fall due is B's
    state.getCurrentWatermarkMs = lambda: days("2012-01-02") * 86_400_000
    assert told() == {("B", "2007-01-01", "2012-01-01", None)} and state.timer == days("2013-01-01")
    assert told(("A", "2005-01-01")) == {("A", "2005-01-01", "2010-01-01", None)}
