"""Alerts for facilities that let their filing period pass, kept current while filings stream in.

The clock is the latest filing day that any facility has sent. Each facility's filing days are kept as streaming state,
with a timer for the day a latest filing falls due, so that an alert is raised when the clock passes that day although
the facility itself sends nothing. A filing that arrives late may withdraw or resolve an alert. Facilities share their
state in groups, since a call of Python for each of them would take far longer than the work itself.

Filings may come in any order, however old. Event times are therefore moved a century ahead and the watermark follows
at a century's distance: it is then exactly the clock, while no filing ever counts as too late.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from plantrisk.functions.dates import iso_date
from plantrisk.sources import buckets
from plantrisk.streaming.filings import filing_stream, run_query

CENTURY = 36_525  # days
EPOCH = date(1970, 1, 1)
YEARS = 5
GROUPS = 1024  # of facilities that share a state
ALERTS = "EPAFacilityID string, filed string, due_date string, resolved string"


@cache
def due_day(filed: int, years: int = YEARS) -> int:
    """The day, as days since 1970, on which a filing falls due; 29 February becomes 28 February."""
    day = EPOCH + timedelta(filed)
    try:
        return (day.replace(year=day.year + years) - EPOCH).days
    except ValueError:
        return (day.replace(year=day.year + years, day=28) - EPOCH).days


def alerts_of(days: dict[int, bool], clock: int) -> list[tuple[str, str, str | None]]:
    """(filed, due_date, resolved) of a facility's filing days that fell due before the next one and before the clock.
    ``days`` tells of each whether it reports a deregistration, after which nothing is due."""
    order, found = sorted(days), []
    for filed, later in zip(order, [*order[1:], None], strict=True):
        due = due_day(filed)
        if not days[filed] and due < (clock if later is None else later):
            found.append(tuple(d if d is None else (EPOCH + timedelta(d)).isoformat() for d in (filed, due, later)))
    return found


def _update(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds new filing days to the state of a group of facilities and returns all alerts of those whose alerts changed.
    A single row without a day says that a facility has none left."""
    days: dict[str, dict[int, bool]] = {}
    new: dict[str, dict[int, bool]] = {}
    told_at = 0
    if state.exists:
        *rows, told_at = state.get
        for facility, filed, ended in zip(*rows, strict=True):
            days.setdefault(facility, {})[filed] = ended
    for batch in batches:
        for facility, filed, ended in zip(*(batch[c].tolist() for c in ("EPAFacilityID", "filed", "ended")), strict=True):
            of = new.setdefault(facility, {})
            of[filed] = of.get(filed, False) or ended
    clock = state.getCurrentWatermarkMs() // 86_400_000
    changed, timers = [], []
    for facility in days.keys() | new.keys():
        before, more = days.get(facility, {}), new.get(facility, {})
        now = before | {d: ended or before.get(d, False) for d, ended in more.items()}
        last = max(now)
        due = due_day(last)
        if due >= clock and not now[last]:
            timers.append(due)
        # Without new filings, only the latest one can fall due.
        if more or told_at <= due < clock:
            found = alerts_of(now, clock)
            if found != (alerts_of(before, told_at) if before else []):
                changed += [(facility, *a) for a in found or [(None, None, None)]]
        days[facility] = now
    rows = [(facility, filed, ended) for facility, of in days.items() for filed, ended in of.items()]
    state.update((*map(list, zip(*rows, strict=True)), clock))
    if timers:
        state.setTimeoutTimestamp(min(timers) * 86_400_000)
    if changed:
        yield pd.DataFrame(changed, columns=["EPAFacilityID", "filed", "due_date", "resolved"])


def _replace_alerts(spark: SparkSession, table_root: str):
    """foreachBatch writer: the alerts of each facility in the batch replace the ones it had."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        facilities = batch.select("EPAFacilityID").distinct()

        def merge(old: DataFrame | None) -> DataFrame:
            return batch if old is None else old.join(facilities, "EPAFacilityID", "left_anti").unionByName(batch)

        buckets.change(spark, table_root, ["EPAFacilityID"], batch, merge)
        batch.unpersist()
    return write


def watch_overdue_filings(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                          trigger_available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table of alerts in ``table_root`` current. Filings without a facility or a real receipt day do not count.
    The result does not depend on the order or number of times that filings arrive, nor on restarts."""
    received = iso_date("ReceiptDate")
    filings = filing_stream(spark, source_dir, max_files_per_trigger).where(F.col("EPAFacilityID").isNotNull() & (received != "1900-01-01"))
    rows = filings.select("EPAFacilityID", F.unix_date(received).alias("filed"), F.col("DeRegistrationDate").isNotNull().alias("ended"),
                          F.date_add(received, CENTURY).cast("timestamp").alias("ahead")).withWatermark("ahead", f"{CENTURY} days")
    alerts = rows.withColumn("group", F.pmod(F.xxhash64("EPAFacilityID"), F.lit(GROUPS))).groupBy("group").applyInPandasWithState(
        _update, ALERTS, "facilities array<string>, filed array<int>, ended array<boolean>, told_at long", "update", "EventTimeTimeout")
    writer = alerts.writeStream.outputMode("update").foreachBatch(_replace_alerts(spark, table_root)).option("checkpointLocation", checkpoint_dir)
    return run_query(writer, trigger_available_now)


def overdue_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """The alerts that :func:`watch_overdue_filings` keeps; ``resolved`` is the day of the next filing, if there is one."""
    table = buckets.read(spark, table_root)
    return spark.createDataFrame([], ALERTS) if table is None else table.where("filed is not null")
