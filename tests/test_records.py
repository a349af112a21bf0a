"""Records of delimited files, read by many tasks per file, against a plain character-by-character reader."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from flightlake.sources.records import sort_out, split_records


def plain(text: str) -> list[tuple[str, list[str]]]:
    records, fields, value, start, k = [], [], "", 0, 0
    state = "start"  # of a field; then "plain", "quoted" or "after" a closing quote
    while k <= len(text):
        c = text[k] if k < len(text) else None
        if state == "quoted" and c is not None:
            if c == '"' and text[k + 1:k + 2] == '"':
                value, k = value + '"', k + 1
            elif c == '"':
                state = "plain"
            else:
                value += c
        elif c == '"' and state == "start":
            state = "quoted"
        elif c == ",":
            fields, value, state = [*fields, value], "", "start"
        elif c == "\n" or c is None:
            raw = text[start:k]
            if c == "\n" or state == "plain":
                raw, value = raw.removesuffix("\r"), value.removesuffix("\r")
            if raw:
                records.append((raw, [*fields, value]))
            fields, value, state, start = [], "", "start", k + 1
        else:
            value, state = value + c, "plain"
        k += 1
    return records[1:]


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_of_split_files(spark, small_splits):
    """Deliberately corrupted text: random quotes, commas and line ends."""
    rng = random.Random(6)
    folder = tempfile.mkdtemp(prefix="records-")
    expected = {}
    for k in range(8):
        end = "\r\n" if k % 2 else "\n"
        pieces = ['"a\nb"', '"x, ""y"""', "plain", "", ' "no" quote', "é€", '"q"tail', end, ",", ",", ",", end]
        if k > 5:
            pieces.append('"')
        body = "".join(rng.choice(pieces) for _ in range(1500 if k else 0)).replace("\r\r", "\r")
        text = "one,two,three" + end + body + ("last" + end if k < 6 else "")
        with open(os.path.join(folder, f"{k}.csv"), "w", encoding="cp1252", newline="") as f:
            f.write(text)
        expected[f"{k}.csv"] = plain(text)
    records = split_records(spark, folder)
    assert spark.read.text(folder).rdd.getNumPartitions() > 10
    got = {name: [] for name in expected}
    for r in records.orderBy("file", "position").collect():
        assert r.position == len(got[os.path.basename(r.file)]) + 1
        got[os.path.basename(r.file)].append((r.record_text, r.fields))
    for name in expected:
        assert got[name] == expected[name], name
    good, malformed = sort_out(records, {"One": "a", "Two": "b", "Three": "c"})
    assert good.count() + malformed.count() == sum(map(len, expected.values()))
    reasons = {(r.fields < 3, r.reason) for r in malformed.select("fields", "reason").distinct().collect()}
    assert reasons == {(True, "too_few_fields"), (False, "too_many_fields")}
