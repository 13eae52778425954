"""Incremental upkeep of stored traces: merged results equal a run over all records."""

from __future__ import annotations

import datetime as dt
import tempfile

import builders as b
import pytest
from oracle import rows_of_spark

from hoptrace.plans import segmentation, upkeep
from hoptrace.plans.context import context

EARLY, LATE = dt.datetime(2023, 3, 2, 14, 20), dt.datetime(2023, 3, 4)
CUT = "2023-03-03 00:00:00"


def written(rows: list, at: dt.datetime) -> list:
    return [(*r[:-1], at) for r in rows]


def new_store() -> str:
    return tempfile.mkdtemp(prefix="hoptrace-store-", dir="/tmp")


def assert_store_is_current(spark, folder: str, root: str) -> None:
    ctx = context(spark, folder)
    assert rows_of_spark(upkeep.stored_segments(ctx, root)) == rows_of_spark(segmentation.segment_latency(spark, folder))
    assert rows_of_spark(upkeep.stored_rejects(ctx, root)) == rows_of_spark(segmentation.rejected_traces(spark, folder))


def test_late_records_complete_join_and_move_traces(spark):
    midnight = 1677801600000000  # 2023-03-03 00:00 UTC
    whole = b.trace(b.BASE_US, seq=1)
    cut_short = b.trace(b.BASE_US + 60_000_000, seq=2)
    # Two halves of one trace, 8 s apart, joined by a late sighting between them.
    halves = [b.record(k, midnight - 4_000_000 + k, seq=3) for k in range(4)] + [b.record(k, midnight + 4_000_000 + k, seq=3) for k in range(4, 8)]
    lost = b.trace(b.BASE_US + 120_000_000, seq=4, skip=(6,))
    alone = b.trace(b.BASE_US + 180_000_000, seq=5)
    early = written(whole + cut_short[:5] + halves + lost, EARLY)
    late = written([whole[2], *cut_short[5:], b.record(3, midnight, seq=3), *alone, alone[0]], LATE)
    folder, root = b.write_tables(spark, early + late), new_store()

    found = {r.sequence.split("/")[0]: tuple(r)[2:] for r in upkeep.update_stored_segments(spark, folder, root, CUT).collect()}
    assert found == {
        "1": (b.BASE_US, 1, "complete", "complete"),
        "2": (b.BASE_US + 60_000_000, 3, "incomplete", "complete"),
        "3": (midnight - 4_000_000, 1, "complete", "complete"),
        "5": (b.BASE_US + 180_000_000, 9, "absent", "complete"),
    }
    assert_store_is_current(spark, folder, root)

    days = upkeep.DayStore(spark, root).days()
    again = upkeep.update_stored_segments(spark, folder, root, CUT)
    assert {r.before for r in again.collect()} == {"complete"}
    assert upkeep.DayStore(spark, root).days() == days


def test_store_equals_a_run_over_all_records(spark, sf0001):
    root = new_store()
    upkeep.update_stored_segments(spark, sf0001, root)
    assert_store_is_current(spark, sf0001, root)


def test_lookbacks_read_only_their_days(spark):
    day = 86_400_000_000
    starts = [b.BASE_US - 9 * day, b.BASE_US - day, b.BASE_US - 30 * 60_000_000, b.BASE_US]
    rows = [r for i, t in enumerate(starts) for r in b.trace(t, seq=i + 1)]
    folder, root = b.write_tables(spark, rows), new_store()
    upkeep.update_stored_segments(spark, folder, root)
    report = upkeep.lookback_report(spark, folder, root)
    found = {(r.lookback_minutes, r["count"], r.median_ms) for r in report.where("leg = 'rtt'").collect()}
    assert found == {(5, 1, 33.0), (60, 2, 33.0), (1440, 3, 33.0)}
    plan = upkeep.stored_segments(context(spark, folder), root, b.BASE_US - day, b.BASE_US)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):]
    assert "2023-03-01" in filters and "2023-02-21" not in filters


@pytest.mark.parametrize("minutes", [(5,), (60, 5)])
def test_lookbacks_of_an_empty_store_have_every_leg(spark, minutes):
    folder = b.write_tables(spark, [])
    report = upkeep.lookback_report(spark, folder, new_store(), minutes).collect()
    assert len(report) == 10 * len(minutes)
    assert {(r["count"], r.median_ms) for r in report} == {(0, None)}
