"""Generic operators on small frames built here, with hand-worked answers."""

from __future__ import annotations
from flightlake.operators.aggregates import (
    box_stats, correlation_matrix, dense_rank_top, linear_trend, top_k, value_counts, with_share,
)
from flightlake.operators.profile import heavy_hitters
from flightlake.operators.relational import build_dimension, keep_first, lookup_key, number_rows


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 3, 4, 100)], "k int, v int")
    r = box_stats(df, "k", "v").first()
    assert (r.q1, r.median, r.q3, r.mean) == (2.0, 3.0, 4.0, 22.0)
    assert (r.whisker_low, r.whisker_high, r.outliers, r.n_years) == (1.0, 4.0, 1, 5)


def test_box_stats_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 3, 4)], "k int, v int")
    assert box_stats(df, "k", "v").first().q1 == 1.75


def test_linear_trend(spark):
    df = spark.createDataFrame([(1, 3), (2, 5), (3, 7), (4, 9)], "x int, y int")
    r = linear_trend(df, "x", "y").orderBy("x").first()
    assert abs(r.slope - 2) < 1e-9 and abs(r.intercept - 1) < 1e-9 and r.direction == "rising"
    single = linear_trend(df.limit(1), "x", "y").first()
    assert single.slope is None and single.direction is None


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "a double, b double, c double")
    cells = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cells) == 9
    assert cells[("a", "b")] is None and cells[("b", "b")] is None
    assert cells[("a", "a")] == 1.0 and 0.99 < cells[("a", "c")] <= 1.0
    assert cells[("a", "c")] == cells[("c", "a")]


def test_shares_of_shown_values_and_of_all_rows(spark):
    rows = spark.createDataFrame([(v,) for v in "aaaaabbbcc"], "v string")
    top = top_k(value_counts(rows, "v", "v"), "events", "v", 2)
    shown = {r.v: r.share_pct for r in with_share(top, "events").collect()}
    of_all = {r.v: r.share_pct for r in with_share(top, "events", base=rows).collect()}
    assert shown == {"a": 62.5, "b": 37.5}
    assert of_all == {"a": 50.0, "b": 30.0}


def test_top_k_cut_and_dense_rank_ties(spark):
    counts = [(f"m{i:02d}", 100 - i) for i in range(10)] + [("m10", 91)]
    df = spark.createDataFrame(counts, "make string, events long")
    assert [r.make for r in top_k(df, "events", "make", 10).collect()][-1] == "m09"
    assert top_k(df, "events", "make", 10).count() == 10
    assert dense_rank_top(df, "events", 10).count() == 11


def test_keep_first_follows_order_not_input_layout(spark):
    # made-up records: the same id delivered three times, in shuffled order
    rows = [(3, "A", "third"), (1, "A", "first"), (2, "A", "second"), (5, "B", "only")]
    df = spark.createDataFrame(rows, "record_no long, id string, v string").repartition(3)
    got = {r.id: (r.record_no, r.v) for r in keep_first(df, ["id"], "record_no").collect()}
    assert got == {"A": (1, "first"), "B": (5, "only")}


def test_lookup_matches_null_to_null(spark):
    events = spark.createDataFrame([(1, "X", None), (2, "X", None), (3, "X", 1.5)],
                                   "source_row long, country string, lat double")
    dim = build_dimension(events, ["country", "lat"], "source_row", "geography_key")
    assert dim.count() == 2
    keyed = {r.source_row: r.geography_key for r in lookup_key(events, dim, ["country", "lat"],
                                                               "geography_key").collect()}
    assert keyed == {1: 1, 2: 1, 3: 3}


def test_heavy_hitters_against_exact_counts(spark):
    values = (["hot"] * 3000 + ["warm"] * 150 + ["mild"] * 80 + [f"rare{i}" for i in range(2000)]
              + [None] * 40)
    df = spark.createDataFrame([(v,) for v in values], "make string").repartition(4)
    got = {r.make: r.approx_count for r in heavy_hitters(df, "make", 0.01).collect()}
    n = len([v for v in values if v is not None])
    exact = {"hot": 3000, "warm": 150, "mild": 80}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
    for v, est in got.items():
        true = exact.get(v, 1)
        assert true >= 0.005 * n and true - 0.005 * n <= est <= true


def test_exact_quantiles_match_brute_force(spark):
    import random

    import numpy as np

    from flightlake.operators.profile import exact_quantiles

    rng = random.Random(7)
    rows = []
    for i in range(600):
        heavy = rng.choice([0, 0, 0, 1, 2, 3, 50])  # many ties, spread over several ranges
        wide = rng.uniform(-90, 90)
        rows.append((heavy, wide if i % 5 else None, None, 42.0 if i == 0 else None))
    df = spark.createDataFrame(rows, "heavy int, wide double, empty double, single double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.column_name: r for r in exact_quantiles(df, df.columns, probs, partitions=5).collect()}
    for col in df.columns:
        values = [r[df.columns.index(col)] for r in rows if r[df.columns.index(col)] is not None]
        assert got[col].n == len(values)
        for i, p in enumerate(probs):
            q = got[col][f"q{i}"]
            if not values:
                assert q is None
            else:
                assert abs(q - float(np.percentile(values, p * 100))) < 1e-9, (col, p)


def test_steps_after_numbering_read_only_their_columns(spark):
    """Seven dimensions are built from the numbered events, each from a few columns."""
    rows = spark.createDataFrame([(3, "c", "x"), (1, "a", "y"), (2, "b", None)], "at long, name string, note string")
    numbered = number_rows(rows, ["at"], "n")
    assert sorted(tuple(r) for r in numbered.select("n", "name").collect()) == [(1, "a"), (2, "b"), (3, "c")]
    plan = numbered.select("n", "name")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "note" not in plan


def test_steps_after_numbering_do_not_count_the_rows_again(spark):
    rows = spark.createDataFrame([(2, "b"), (None, "z"), (2, "a"), (1, None)], "at long, name string")
    numbered = number_rows(rows, ["at", "name"], "n")
    assert sorted(tuple(r) for r in numbered.select("n", "at", "name").collect()) == [
        (1, None, "z"), (2, 1, None), (3, 2, "a"), (4, 2, "b")]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan
    assert number_rows(rows.where("at > 9"), ["at"], "n").count() == 0
