"""Reading delivered CSV extracts."""

from __future__ import annotations

import os
import tempfile

import pytest

from flightlake.sources.extract import csv_scan

COLUMNS = ["event_id", "make", "location"]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(b"\r\n".join(lines) + b"\r\n")


def test_cp1252_quotes_newlines_and_file_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up delivery: two files, Windows-1252 bytes, quoted commas, doubled quotes, a newline
    _write(folder, "extract_200001.csv", [
        b"Event.Id,Make,Location",
        b"E1,Caf\xe9 \x92Air\x92,\"Town, \"\"Old\"\" Quarter\"",
        b"E2,\x80uro,\"two\nlines\"",
        b"E3,N/A,",
    ])
    _write(folder, "extract_200002.csv", [b"Event.Id,Make,Location", b"E4,Later,Somewhere"])
    df = csv_scan(spark, folder, COLUMNS)
    rows = df.orderBy("record_no").collect()
    assert [r.event_id for r in rows] == ["E1", "E2", "E3", "E4"]
    assert rows[0].make == "Café ’Air’"
    assert rows[0].location == 'Town, "Old" Quarter'
    assert rows[1].make == "€uro" and rows[1].location == "two\nlines"
    assert rows[2].make is None and rows[2].location is None
    assert len({r.record_no for r in rows}) == 4


def test_records_are_numbered_over_all_files_whole_or_split(spark, tmp_path):
    from flightlake.sources.extract import number_records

    folder = tmp_path / "delivery"
    folder.mkdir()
    # made-up delivery of three files, the second long enough for several splits
    sizes, at = [3, 4000, 2], 0
    for number, size in enumerate(sizes):
        lines = [f"E{k},Maker {k},Town".encode() for k in range(at + 1, at + size + 1)]
        _write(str(folder), f"extract_{number}.csv", [b"Event.Id,Make,Location", *lines])
        at += size
    headers = dict(zip(["Event.Id", "Make", "Location"], COLUMNS))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for multi_line in (True, False):
            numbered = number_records(spark, str(folder), headers, str(tmp_path / f"stored-{multi_line}"), multi_line=multi_line)
            assert sorted((r.record_no, r.event_id) for r in numbered.collect()) == [(k, f"E{k}") for k in range(1, at + 1)]
            scanned = csv_scan(spark, str(folder), headers, multi_line=multi_line)
            assert [r.event_id for r in scanned.orderBy("record_no").collect()] == [f"E{k}" for k in range(1, at + 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_delivery_headers_are_checked_and_renamed(spark):
    from flightlake.plans.cleaning import raw_to_silver, read_delivery
    from flightlake.plans.schema import SOURCE_HEADERS

    folder = tempfile.mkdtemp(prefix="delivery-")
    header = ",".join(SOURCE_HEADERS).encode()
    values = {"Event.Id": b" EV1 ", "Make": b"Caf\xe9", "Event.Date": b"03-02-2001", "Total.Fatal.Injuries": b"2.0"}
    # made-up record in the delivered layout
    row = b",".join(values.get(h, b"") for h in SOURCE_HEADERS)
    _write(folder, "extract_200102.csv", [header, row])
    raw = read_delivery(spark, folder)
    assert raw.columns[:2] == ["record_no", "extract_name"]
    r = raw_to_silver(raw).first()
    assert (r.event_id, r.make, str(r.event_date), r.total_fatal_injuries) == ("EV1", "Café", "2001-02-03", 2)
    assert raw.first().extract_name == "extract_200102.csv"

    bad = tempfile.mkdtemp(prefix="delivery-bad-")
    _write(bad, "extract_200103.csv", [header.replace(b"Event.Id", b"EventId"), row])
    with pytest.raises(Exception):
        read_delivery(spark, bad).collect()


def test_select_rename_requires_every_column(spark):
    from flightlake.operators.relational import select_rename

    df = spark.createDataFrame([(1, 2)], "`Event.Id` int, `Make` int")
    assert select_rename(df, {"Make": "make", "Event.Id": "event_id"}).columns == ["make", "event_id"]
    with pytest.raises(ValueError):
        select_rename(df, {"Model": "model"})


def test_layer_tables_take_defaults_and_overwrites(spark):
    from flightlake.sources.tables import create_layer, insert_overwrite

    path = os.path.join(tempfile.mkdtemp(prefix="layer-"), "t")
    schema = spark.createDataFrame([], "id long, deaths int").schema
    create_layer(spark, "scratch_layer", {"t": (schema, path)}, defaults={"deaths": "0"})
    spark.sql("INSERT INTO scratch_layer.t (id) VALUES (1)")
    assert [tuple(r) for r in spark.table("scratch_layer.t").collect()] == [(1, 0)]
    insert_overwrite(spark.createDataFrame([(3, 2), (4, 5)], "id long, deaths int"), "scratch_layer.t")
    assert sorted(tuple(r) for r in spark.table("scratch_layer.t").collect()) == [(3, 2), (4, 5)]


def test_failed_change_of_folders_restores_the_old_tables(spark, tmp_path):
    from flightlake.sources.tables import create_layer, point_tables

    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    spark.createDataFrame([(1,)], "id int").write.parquet(old)
    spark.createDataFrame([(2,)], "id long").write.parquet(new)
    schemas = {path: spark.read.parquet(path).schema for path in (old, new)}
    create_layer(spark, "moved_layer", {"t": (schemas[old], old)}, comments={"t": "A table.", "id": "A number."})
    assert spark.catalog.listColumns("moved_layer.t")[0].description == "A number."
    with pytest.raises(Exception):
        point_tables(spark, {"moved_layer.t": (schemas[new], new), "no_such_layer.u": (schemas[new], new)})
    assert [tuple(r) for r in spark.table("moved_layer.t").collect()] == [(1,)]
    point_tables(spark, {"moved_layer.t": (schemas[new], new)})
    assert spark.table("moved_layer.t").dtypes == [("id", "bigint")]
    assert [tuple(r) for r in spark.table("moved_layer.t").collect()] == [(2,)]
