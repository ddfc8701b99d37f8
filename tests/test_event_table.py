"""The event table: deliveries sent again, compaction, and a compaction that fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercata.session import new_run_folder
from mercata.sources.event_table import EventTable
from mercata.sources.tables import read_table
from mercata.sources.warehouse import Warehouse


def texts(events):
    return sorted(row[0] for row in events.select(F.to_json(F.struct("*"))).collect())


def test_compaction_keeps_every_event(spark, odd, monkeypatch):
    log = EventTable(Warehouse(spark, new_run_folder(spark, "events")))
    events = read_table(spark, odd, "lineage_events")
    for turn in (0, 1, 2, 1, 0):
        log.append(f"part {turn}", events.where(F.pmod(F.xxhash64("run.runId"), F.lit(3)) == turn))
    expected = texts(events)
    assert texts(log.read()) == expected

    with monkeypatch.context() as failing:
        failing.setattr(Warehouse, "_switch", lambda *_: (_ for _ in ()).throw(OSError("made to fail")))
        with pytest.raises(OSError):
            log.compact()
    assert texts(log.read()) == expected

    for _ in range(2):
        assert log.compact(events_per_file=40) == len(expected)
        assert texts(log.read()) == expected
    months = log.files_by_month().collect()
    assert sum(row["events"] for row in months) == len(expected) and None in {row["month"] for row in months}
    assert all(row["files"] <= -(-row["events"] // 40) for row in months)
    assert log.append("part 2", events) == 0
    assert log.append("part 3", events.limit(1)) == 1 and log.read().count() == len(expected) + 1
