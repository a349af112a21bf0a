"""Command-line jobs, run in-process on the shared test session."""

from __future__ import annotations

import os
import tempfile

from oracle import data_dir
from flightlake.cli import main


def test_refresh_and_report_commands(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="cli-")
    sizes = main(["refresh", os.path.join(folder, "accident_extract.parquet"), os.path.join(root, "wh")], spark)
    assert sizes["fact"] == sizes["silver"] - sizes["rejects"]
    out = os.path.join(root, "phases")
    main(["report", "critical_phases", folder, out], spark)
    assert spark.read.parquet(out).columns == ["event_id", "phase", "events", "deaths"]


def test_clean_then_star_commands(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="cli-")
    report = main(["clean", os.path.join(folder, "accident_extract.parquet"), os.path.join(root, "silver")], spark)
    assert report["rows_read"] - report["duplicates_removed"] == report["rows_loaded"]
    paths = main(["star", os.path.join(root, "silver"), os.path.join(root, "gold")], spark)
    assert spark.read.parquet(paths["fact_accident"]).count() > 0


def test_stream_command_loads_arrived_files(spark):
    from test_streaming import _deliver

    from flightlake.streaming.extract_stream import StreamPaths, loaded_silver

    root = tempfile.mkdtemp(prefix="cli-stream-")
    landing = os.path.join(root, "landing")
    _deliver(spark, landing, "extract_1", [(1, "E1", "2005-05-05", "1"), (2, "E1", "2005-05-05", "3")])
    result = main(["stream", landing, os.path.join(root, "out")], spark)
    assert result["batches"] >= 1
    rows = loaded_silver(spark, StreamPaths(os.path.join(root, "out"))).collect()
    assert [(r.event_id, r.total_fatal_injuries) for r in rows] == [("E1", 1)]
