"""Hot spots on small made-up maps, the layout for dashboard filters, maker totals and inferred types."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from flightlake.plans import delivery_types, filter_layout, hotspots, maker_totals
from flightlake.sources import tables
from oracle import data_dir

EVENTS = "event_id string, latitude decimal(10,6), longitude decimal(10,6), total_fatal_injuries int"


def _kilometres(a, b):
    (lat, lon), (other_lat, other_lon) = (map(math.radians, map(float, p)) for p in (a, b))
    h = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_hot_spots_equal_all_pairs_at_crowded_and_odd_places(spark):
    rng = random.Random(4)
    # a crowd, both sides of the date line, around a pole, and one very frequent place
    around = [(47.1, 8.2, 0.3), (-16.9, 180.0, 0.2), (89.95, 0.0, 180.0)]
    rows = []
    for n in range(450):
        lat, lon, spread = around[n % 3]
        east = lon + rng.uniform(-spread, spread)
        rows.append((str(n), round(min(lat + rng.uniform(-0.2, 0.2), 90), 6), round(east - 360 if east > 180 else east, 6), rng.choice([None, 0, 3])))
    rows += [("same", 47.1, 8.2, 1)] * 150 + [("no place", None, 8.2, 9), (None, 0.0, 0.0, 2)]
    events = spark.createDataFrame([(i, *(None if v is None else str(v) for v in p), d) for i, *p, d in rows],
                                   "event_id string, lat string, lon string, total_fatal_injuries int")
    events = events.select("event_id", F.col("lat").cast("decimal(10,6)").alias("latitude"),
                           F.col("lon").cast("decimal(10,6)").alias("longitude"), "total_fatal_injuries")
    located = [r for r in rows if r[1] is not None]
    expected = []
    for k, (name, *place, _) in enumerate(located):
        near = [r[3] or 0 for m, r in enumerate(located) if m != k and _kilometres(place, r[1:3]) <= 20]
        expected.append((str(name), len(near), sum(near)))
    found = [(str(r[0]), r[1], r[2]) for r in hotspots.nearby_events(events).collect()]
    assert sorted(found) == sorted(expected)
    assert hotspots.nearby_events(spark.createDataFrame([], EVENTS)).count() == 0


def _rows_scanned(df) -> int:
    """Rows that the Parquet reader handed on when ``df`` ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_each_filter_reads_part_of_the_stored_table(spark):
    events = tables.read_table(spark, data_dir("sf0.1"), "accident_events")
    path = os.path.join(tempfile.mkdtemp(prefix="filters-"), "events")
    page_rows = filter_layout.write_filter_layout(events, path)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(events).count() == 0 and stored.count() == events.count()
    costs = {r.filter_name: r for r in filter_layout.filter_read_costs(stored, page_rows).collect()}
    assert costs.keys() == filter_layout.DASHBOARD_FILTERS.keys()
    for name, ranges in filter_layout.DASHBOARD_FILTERS.items():
        cost, matching = costs[name], events.where(filter_layout.matches(ranges))
        assert cost.matches == matching.count() <= cost.rows_read < cost.rows_stored
        condition = filter_layout.matches(ranges)
        for column, low, high in ranges:  # plain comparisons reach the reader
            condition = (F.col(column) >= F.lit(low).cast(events.schema[column].dataType)) & condition
            if high is not None:
                condition = (F.col(column) <= F.lit(high).cast(events.schema[column].dataType)) & condition
        assert _rows_scanned(stored.where(condition).select("event_id")) == cost.rows_read


def test_filter_costs_of_an_empty_table(spark):
    events = tables.read_table(spark, data_dir("sf0.001"), "accident_events").limit(0)
    path = os.path.join(tempfile.mkdtemp(prefix="filters-"), "events")
    page_rows = filter_layout.write_filter_layout(events, path)
    rows = filter_layout.filter_read_costs(spark.read.schema(events.schema).parquet(path), page_rows).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0)] * len(filter_layout.DASHBOARD_FILTERS)


def test_maker_totals_survive_a_stop_and_a_second_delivery(spark, monkeypatch):
    folder, root = data_dir("odd"), tempfile.mkdtemp(prefix="makers-")
    silver, totals = os.path.join(root, "silver"), os.path.join(root, "totals")
    raw = tables.read_table(spark, folder, "accident_extract")
    tables.overwrite(tables.read_table(spark, folder, "accident_events"), silver)
    tables.create_namespace(spark, "maker_test", os.path.join(root, "db"))
    maker_totals.start_totals(spark, silver, totals, "maker_test.totals")

    def check():
        stored = spark.newSession().table("maker_test.totals")
        recount = maker_totals.maker_stats(spark.read.parquet(silver))
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, recount.collect()))
        return stored.agg(F.sum("events")).first()[0]

    before = check()
    with monkeypatch.context() as m, pytest.raises(RuntimeError):  # stops after the totals, before the events
        m.setattr(tables, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        maker_totals.add_delivery(spark, silver, totals, raw, "may")
    added = maker_totals.add_delivery(spark, silver, totals, raw, "may").agg(F.sum("events")).first()[0]
    assert added > 0 and check() == before + added
    assert maker_totals.add_delivery(spark, silver, totals, raw, "may again").count() == 0
    assert check() == before + added


def test_inferred_types_per_file(spark):
    cases = {
        "whole": (["1", " -007 ", None, "+9223372036854775807"], "bigint"), "too_long": (["9223372036854775808", "1"], "double"),
        "decimal": (["1", ".5", "2.", "1e3"], "double"), "truth": (["True", "false"], "boolean"), "spaced_truth": (["True "], "string"),
        "mixed": (["True", "1"], "string"), "suffix": (["12D"], "string"), "words": (["NaN"], "string"), "none": ([None], None),
    }
    records = spark.createDataFrame([(name, value) for name, (values, _) in cases.items() for value in values], "file string, v string")
    files = spark.createDataFrame([(name,) for name in [*cases, "empty"]], "file string")
    rows = delivery_types.delivery_types(records, files, ["v"], "file").collect()
    assert {r.file: r.data_type for r in rows} == {name: found for name, (_, found) in cases.items()} | {"empty": None}
    assert {r.overall_type for r in rows} == {"string"}
    assert {r.file: r.non_missing for r in rows}["whole"] == 3
    nothing = delivery_types.delivery_types(records.limit(0), files, ["v"], "file").collect()
    assert len(nothing) == len(files.collect()) and all(r.overall_type is None and r.non_missing == 0 for r in nothing)


def test_search_leaves_out_cells_without_surface(spark):
    """Of the 27 cells around a place, most lie above or below the ground or too far away."""
    cells = [(6371.0 * 0.6, 6371.0 * 0.48, 6371.0 * 0.64, (190 + a, 152 + b, 203 + c))
             for a in range(3) for b in range(3) for c in range(3)]
    rows = spark.createDataFrame(cells, "x double, y double, z double, parent struct<x: long, y: long, z: long>")
    kept = {tuple(r.parent) for r in hotspots.within_reach(rows, 20.0, 20.0).collect()}
    assert (191, 152, 203) in kept and len(kept) <= 18


def test_types_read_the_records_once(spark, tmp_path):
    path = str(tmp_path / "records")
    spark.createDataFrame([(1, "7"), (1, None), (2, "x")], "file_no long, a string").write.parquet(path)
    files = spark.createDataFrame([(1,), (2,), (3,)], "file_no long")
    types = delivery_types.delivery_types(spark.read.parquet(path), files, ["a"], "file_no")
    assert types.inputFiles() == []
    found = {(r.file_no, r.non_missing, r.data_type, r.overall_type) for r in types.collect()}
    assert found == {(1, 1, "bigint", "string"), (2, 1, "string", "string"), (3, 0, None, "string")}
