"""Laws of the cleaning, modelling, merge, layout and sketch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from flightlake.operators.aggregates import correlation_matrix
from flightlake.plans import cleaning, profiling
from flightlake.plans.schema import SOURCE_COLUMNS
from flightlake.sources import tables

STAMP = dt.datetime(2024, 1, 2, 3, 4, 5)


def _raw(spark, rows):
    """A raw extract built from (record_no, event_id, make) triples; other columns empty."""
    cols = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    full = [(r, "extract_200001.csv", *[{"event_id": e, "make": m}.get(c) for c in SOURCE_COLUMNS])
            for r, e, m in rows]
    return spark.createDataFrame(full, f"record_no long, extract_name string, {cols}")


def test_padded_and_missing_ids_merge(spark):
    raw = _raw(spark, [(1, "A", "first"), (2, " A ", "second"), (3, None, "third"), (4, "unk", "fourth")])
    silver = cleaning.raw_to_silver(raw, STAMP)
    got = {r.event_id: (r.source_row, r.make) for r in silver.collect()}
    assert got == {"A": (1, "first"), "UNKNOWN": (3, "third")}
    assert cleaning.load_audit(raw).first().duplicates_removed == 2


def test_raw_to_silver_matches_sql_and_ignores_layout(spark):
    folder = data_dir("sf0.01")
    raw = tables.read_table(spark, folder, "accident_extract")
    silver = cleaning.raw_to_silver(raw, STAMP).drop("created_at")
    shuffled = cleaning.raw_to_silver(raw.repartition(7, "make"), STAMP).drop("created_at")
    assert silver.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(silver).count() == 0
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accident_extract AS SELECT * FROM read_parquet('{folder}/accident_extract.parquet')")
    expected = con.execute(
        f"SELECT count(*), count(DISTINCT event_id), sum(record_no) FROM "
        f"(SELECT * FROM ({cleaning.CLEAN_FIELDS_SQL}) QUALIFY row_number() OVER "
        f"(PARTITION BY event_id ORDER BY record_no) = 1)").fetchone()
    got = silver.agg(F.count(F.lit(1)), F.count_distinct("event_id"), F.sum("source_row")).first()
    assert tuple(got) == tuple(expected)


def test_merge_adds_only_new_ids_and_is_idempotent(spark):
    folder = data_dir("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "silver")
    events = tables.read_table(spark, folder, "accident_events")
    tables.overwrite(events, path)
    raw = tables.read_table(spark, folder, "accident_extract")
    once = cleaning.merge_into_silver(spark, path, raw, STAMP)
    n_once = once.count()
    twice = cleaning.merge_into_silver(spark, path, raw, STAMP)
    assert twice.count() == n_once
    assert twice.select("event_id").distinct().count() == n_once
    assert events.exceptAll(twice.select(*events.columns)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    raw = tables.read_table(spark, data_dir(scale), "accident_extract")
    approx = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_profile(raw).collect()}
    exact = {r.column_name: r.distinct_values for r in profiling.categorical_summary(raw).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(0.05 * n, 5 if n < 100 else 0), (c, approx[c], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, scale):
    silver = tables.read_table(spark, data_dir(scale), "accident_events")
    for r in profiling.approx_numeric_quantiles(silver).collect():
        values = sorted(x[0] for x in silver.select(F.col(r.column_name).cast("double"))
                        .where(F.col(r.column_name).isNotNull()).collect())
        assert r.n == len(values)
        for q, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert got in values
            lo, hi = values.index(got), len(values) - 1 - values[::-1].index(got)
            target = q * (len(values) - 1)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_stream_free_correlation_is_symmetric(spark):
    silver = tables.read_table(spark, data_dir("odd"), "accident_events")
    cols = silver.select(F.year("event_date").alias("y"), "number_of_engines", "total_uninjured")
    cells = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(cols, cols.columns).collect()}
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitter_makes_against_exact_counts(spark, scale):
    from flightlake.functions.text import is_missing

    folder = data_dir(scale)
    got = {r.make: r.approx_count for r in profiling.run_heavy_hitter_makes(spark, folder).collect()}
    raw = tables.read_table(spark, folder, "accident_extract")
    exact = {r.make: r.n for r in raw.where(~is_missing("make")).groupBy("make")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    for make, estimate in got.items():
        assert exact[make] >= 0.005 * n and exact[make] - 0.005 * n <= estimate <= exact[make]
