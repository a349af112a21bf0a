"""Exactly-once incremental loading of delivered extract files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from flightlake.plans.cleaning import clean_fields, extract_schema
from flightlake.plans.schema import SOURCE_COLUMNS
from flightlake.streaming.extract_stream import (
    StreamPaths, fatal_feed, load_batch, loaded_silver, new_first_records, new_ids_stream, start_extract_stream,
    update_yearly_counts, yearly_counts,
)


def _deliver(spark, landing, name, rows):
    """Write one delivered file of made-up records: (record_no, event_id, event_date, fatal count)."""
    cols = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    full = []
    for r, e, d, fatal in rows:
        values = {"event_id": e, "event_date": d, "total_fatal_injuries": fatal}
        full.append((r, "extract_200001.csv", *[values.get(c) for c in SOURCE_COLUMNS]))
    df = spark.createDataFrame(full, f"record_no long, extract_name string, {cols}").coalesce(1)
    staging = os.path.join(tempfile.mkdtemp(prefix="staging-"), name)
    df.write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(landing, f"{name}.parquet"))


def test_later_versions_and_restarts_load_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, paths = os.path.join(root, "landing"), StreamPaths(os.path.join(root, "out"))
    _deliver(spark, landing, "extract_1", [(1, "A", "2001-01-05", "0"), (2, "B", "2002-03-04", "2"),
                                           (3, " A ", "2001-01-05", "9")])
    start_extract_stream(spark, landing, paths).awaitTermination()
    _deliver(spark, landing, "extract_2", [(4, "B", "2002-03-04", "0"), (5, "C", "2003-07-08", "1"),
                                           (6, "D", "2001-11-30", "0")])  # D arrives late, for 2001
    start_extract_stream(spark, landing, paths).awaitTermination()

    silver = {r.event_id: (r.source_row, r.total_fatal_injuries) for r in loaded_silver(spark, paths).collect()}
    assert silver == {"A": (1, 0), "B": (2, 2), "C": (5, 1), "D": (6, 0)}
    assert loaded_silver(spark, paths).count() == 4
    assert sorted(r.event_id for r in fatal_feed(spark, paths).collect()) == ["B", "C"]
    assert {r.year: r.events for r in yearly_counts(spark, paths).collect()} == {2001: 2, 2002: 1, 2003: 1}


def test_replayed_batch_overwrites_its_own_output(spark):
    paths = StreamPaths(os.path.join(tempfile.mkdtemp(prefix="replay-"), "out"))
    values = {"event_id": "Z", "total_fatal_injuries": "3"}
    raw = spark.range(1).select(F.lit(7).alias("record_no"),
                                *[F.lit(values.get(c)).cast("string").alias(c) for c in SOURCE_COLUMNS])
    firsts = clean_fields(raw)
    load_batch(firsts, 4, paths)
    load_batch(firsts, 4, paths)  # the same batch written again after a failure
    assert [r.event_id for r in loaded_silver(spark, paths).collect()] == ["Z"]
    assert [r.deaths for r in fatal_feed(spark, paths).collect()] == [3]


def test_earliest_record_wins_across_files_of_a_batch(spark, tmp_path):
    """Missing ids share one event; an exact copy and an earlier version arrive in one batch."""
    landing, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "out"))
    _deliver(spark, landing, "extract_1", [(9, None, "2001-01-01", "1"), (4, "A", "2001-01-02", "4"),
                                           (3, None, "2001-01-03", "3")])
    _deliver(spark, landing, "extract_2", [(2, "A", "2001-01-04", "2"), (5, None, None, "5"),
                                           (7, "B", None, "7"), (2, "A", "2001-01-04", "2")])
    start_extract_stream(spark, landing, paths).awaitTermination()
    rows = loaded_silver(spark, paths).collect()
    assert sorted((r.event_id, r.source_row, r.total_fatal_injuries) for r in rows) == [
        ("A", 2, 2), ("B", 7, 7), ("UNKNOWN", 3, 3)]


def test_batch_rebuilt_after_a_crash_while_writing(spark, tmp_path):
    """The last batch's progress and part of its output are lost; a restart gives the same rows."""
    landing, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "out"))
    for number, rows in enumerate([[(1, "A", "2001-01-05", "0")], [(2, "A", "2001-01-05", "5"), (3, "B", "2002-03-04", "2")]]):
        _deliver(spark, landing, f"extract_{number}", rows)
        start_extract_stream(spark, landing, paths).awaitTermination()
        (tmp_path / "out" / "_checkpoint" / "commits" / str(number)).unlink()
        (tmp_path / "out" / "_checkpoint" / "commits" / f".{number}.crc").unlink(missing_ok=True)
        for part in (tmp_path / "out" / "yearly_counts" / f"batch_id={number}").glob("*.parquet"):
            part.unlink()
        start_extract_stream(spark, landing, paths).awaitTermination()
    assert sorted((r.event_id, r.source_row) for r in loaded_silver(spark, paths).collect()) == [("A", 1), ("B", 3)]
    assert {r.year: r.events for r in yearly_counts(spark, paths).collect()} == {2001: 1, 2002: 1}


def test_counts_survive_a_folder_without_data(spark, tmp_path):
    """A first batch that died while writing leaves an empty folder behind."""
    paths = StreamPaths(str(tmp_path))
    (tmp_path / "yearly_counts" / "batch_id=0").mkdir(parents=True)
    new = spark.createDataFrame([("a", dt.date(2001, 5, 1))], "event_id string, event_date date")
    update_yearly_counts(new, 0, paths)
    assert [tuple(r) for r in yearly_counts(spark, paths).collect()] == [(2001, 1)]


def test_state_keeps_a_few_numbers_per_event(spark, tmp_path):
    """Whole records would fill the executors as the history grows."""
    landing, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "out"))
    _deliver(spark, landing, "extract 1", [(1, "A", "2001-01-05", "0"), (2, "B", "2002-03-04", "2")])
    start_extract_stream(spark, landing, paths).awaitTermination()
    state = spark.read.format("statestore").load(paths.checkpoint)
    assert state.count() == 2
    assert "string" not in state.schema["value"].dataType.simpleString()


def test_first_records_are_fetched_without_sorting_records(spark, tmp_path):
    """Sorting a batch's whole records would take memory in step with its files."""
    landing = str(tmp_path / "landing")
    _deliver(spark, landing, "extract_1", [(3, "A", "2001-01-05", "3"), (1, "B", "2001-01-05", "1")])
    _deliver(spark, landing, "extract_2", [(2, "A", "2001-01-05", "2"), (2, "A", "2001-01-05", "2")])
    new_ids_stream(spark.read.schema(extract_schema()).parquet(landing)).write.parquet(str(tmp_path / "ids"))
    firsts = new_first_records(spark.read.parquet(str(tmp_path / "ids")), landing)
    assert sorted((r.event_id, r.record_no, r.total_fatal_injuries) for r in firsts.collect()) == [("A", 2, 2), ("B", 1, 1)]
    assert "Sort" not in firsts._jdf.queryExecution().executedPlan().toString()
