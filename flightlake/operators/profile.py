"""Column profiles: counts, nulls, distinct values, modes and sketches.

Each profile reads its input once, whatever the number of columns: per-column
measures are computed in one aggregation and reshaped to one row per column
with ``unpivot`` / ``inline``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.numbers import percent
from flightlake.functions.labels import band


def per_column(df: DataFrame, cols: Sequence[str],
               measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per column with each named measure, from a single aggregation."""
    aggs = [fn(c).alias(f"{name}:{c}") for c in cols for name, fn in measures.items()]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"`{name}:{c}`").alias(name) for name in measures])
            for c in cols]
    return stats.select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame, cols: Sequence[str], is_missing: Callable[[str], Column]) -> DataFrame:
    """(column_name, missing) for every column, in one pass."""
    return per_column(df, cols, {"missing": lambda c: F.count_if(is_missing(c))})


def null_profile(df: DataFrame, cols: Sequence[str], is_missing: Callable[[str], Column],
                 k: int = 15) -> DataFrame:
    """The ``k`` columns with most missing values (ties to the smaller name).

    Columns without missing values are left out. ``missing_pct`` is rounded
    half away from zero to 2 places and banded: critical > 50, high > 20,
    medium > 5, else low.
    """
    counts = per_column(df, cols, {"missing": lambda c: F.count_if(is_missing(c)),
                                   "rows": lambda c: F.count(F.lit(1))})
    top = (counts.where(F.col("missing") > 0)
           .orderBy(F.col("missing").desc(), F.col("column_name").asc()).limit(k))
    pct = percent(F.col("missing"), F.col("rows"))
    return top.select("column_name", F.col("missing").cast("bigint").alias("missing"),
                      pct.alias("missing_pct"),
                      band(pct, [(50, "critical"), (20, "high"), (5, "medium")], "low").alias("band"))


def completeness(df: DataFrame, cols: Sequence[str], is_missing: Callable[[str], Column]) -> DataFrame:
    """Total cells, filled cells and percentage filled over ``cols`` (one row)."""
    filled = sum((F.count_if(~is_missing(c)) for c in cols), F.lit(0))
    total = F.count(F.lit(1)) * F.lit(len(cols))
    stats = df.agg(total.cast("bigint").alias("total_cells"), filled.cast("bigint").alias("filled_cells"))
    return stats.withColumn("filled_pct", percent(F.col("filled_cells"), F.col("total_cells")))


def categorical_summary(df: DataFrame, cols: Sequence[str], is_missing: Callable[[str], Column]) -> DataFrame:
    """Per column: non-missing values, distinct values, mode and its count.

    The columns are unpivoted into (column, value) pairs and counted with a
    partially aggregated group-by, so hot values combine map-side. The mode's
    ties go to the smaller value. Columns without values give n 0, top null.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(~is_missing(c), F.col(c).cast("string")).alias("value"))
        for c in cols])))
    counts = (pairs.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    summary = counts.groupBy("column_name").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("distinct_values"),
        F.min_by(F.col("value"), F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").alias("top_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(summary, "column_name", "left")
            .select("column_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "top",
                    F.coalesce("top_count", F.lit(0)).cast("bigint").alias("top_count")))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Linearly interpolated exact quantiles per column, computed without one big group.

    Returns (column_name, n, q0, q1, ...) for the given probabilities; n 0
    and null quantiles for a column without values. The 0-based position of
    quantile p is p * (n - 1); the result interpolates between the values at
    the two neighbouring positions.

    Distinct values are counted per column (combined map-side), then
    range-partitioned by (column, value). Inside each range a running sum
    gives every value its span of positions; per-range totals (one row per
    range and column) give each range its offset. A value's global span is
    offset + running sum, and each wanted position is found by an equi-join
    on the column name with a range condition against a broadcast of six
    positions per column. No task ever holds more than one range.
    """
    spark = df.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    long = (df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
        .where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    ranged = (counts.repartitionByRange(parts, "column_name", "value")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())  # the bounds of the ranges are sampled anew whenever the shuffle runs
    running = Window.partitionBy("_pid", "column_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_cum", F.sum("_n").over(running))
    totals = ranged.groupBy("column_name", "_pid").agg(F.sum("_n").alias("_t"))
    before = Window.partitionBy("column_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    spans = (ranged.join(F.broadcast(offsets), ["column_name", "_pid"])
             .select("column_name", "value", (F.col("_off") + F.col("_cum")).alias("_hi"), "_n"))
    sizes = totals.groupBy("column_name").agg(F.sum("_t").alias("n"))
    wanted = sizes.select("column_name", "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)])))
    pos = F.col("_p") * (F.col("n") - 1)
    wanted = wanted.select("column_name", "n", "_q", pos.alias("_pos"),
                           F.floor(pos).cast("long").alias("_lo_rank"),
                           F.ceil(pos).cast("long").alias("_hi_rank"))
    ranks = wanted.select("column_name", "_q", "_pos", F.inline(F.array(
        F.struct(F.lit("lo").alias("_side"), F.col("_lo_rank").alias("_rank")),
        F.struct(F.lit("hi").alias("_side"), F.col("_hi_rank").alias("_rank")))))
    cond = ((spans["column_name"] == ranks["column_name"])
            & (F.col("_rank") >= F.col("_hi") - F.col("_n")) & (F.col("_rank") < F.col("_hi")))
    found = (spans.join(F.broadcast(ranks), cond)
             .select(spans["column_name"], "_q", "_pos", "_side", "value"))
    per_q = (found.groupBy("column_name", "_q", "_pos")
             .agg(F.max(F.when(F.col("_side") == "lo", F.col("value"))).alias("_v_lo"),
                  F.max(F.when(F.col("_side") == "hi", F.col("value"))).alias("_v_hi"))
             .withColumn("_qv", F.col("_v_lo") + (F.col("_pos") - F.floor("_pos"))
                         * (F.col("_v_hi") - F.col("_v_lo"))))
    pivot = per_q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("_q") == i, F.col("_qv"))).alias(f"q{i}") for i in range(len(probs))])
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(sizes, "column_name", "left").join(pivot, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    *[F.col(f"q{i}") for i in range(len(probs))]))


def numeric_summary(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """n, mean, sample std, min, q1, median, q3, max per column, as doubles.

    Moments and extremes come from one aggregation. Exact quartiles are
    linearly interpolated (q1 of 1,2,3,4 is 1.75) and computed by
    ``exact_quantiles``, which never gathers a column's values in one
    place; ``exact=False`` uses bounded approximate summaries instead.
    """
    moments = per_column(df, cols, {
        "n": lambda c: F.count(c),
        "mean": lambda c: F.avg(F.col(c).cast("double")),
        "std": lambda c: F.stddev_samp(F.col(c).cast("double")),
        "min": lambda c: F.min(F.col(c).cast("double")),
        "max": lambda c: F.max(F.col(c).cast("double")),
    })
    if exact:
        quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).select(
            "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    else:
        quart = approx_quantiles(df, cols).select("column_name", "q1", "median", "q3")
    return (moments.join(quart, "column_name", "left")
            .select("column_name", F.col("n").cast("bigint").alias("n"), "mean", "std", "min",
                    "q1", "median", "q3", "max"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles (values that occur in the column).

    ``percentile_approx`` keeps a bounded summary per task (rank error about
    ``1 / accuracy`` of n), so memory does not grow with the data.
    """
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = per_column(df, cols, {
        "n": lambda c: F.count(c),
        "q": lambda c: F.percentile_approx(F.col(c).cast("double"), qs, accuracy),
    })
    return stats.select("column_name", F.col("n").cast("bigint").alias("n"),
                        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                        F.col("q")[2].alias("q3"))


def approx_distinct(df: DataFrame, cols: Sequence[str], is_missing: Callable[[str], Column],
                    lg_config_k: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog distinct estimates per column, one pass.

    Each column gets a mergeable HLL sketch of ``2^lg_config_k`` buckets
    (16 KB at the default, relative standard error about 0.8%); tasks build
    partial sketches and Spark unions them, so memory does not grow with the
    data. Small cardinalities are counted exactly before the sketch switches
    to estimation.
    """
    est = per_column(df, cols, {
        "rows": lambda c: F.count(F.lit(1)),
        "approx_distinct": lambda c: F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(~is_missing(c), F.col(c)), lg_config_k)),
    })
    return est.select("column_name", F.col("rows").cast("bigint").alias("rows"),
                      F.col("approx_distinct").cast("bigint").alias("approx_distinct"))


def heavy_hitters(values: DataFrame, col: str, support: float) -> DataFrame:
    """Values holding at least ``support`` of the rows, with lower-bound counts.

    One aggregation merges the tasks' frequent-item sketches, whose size
    follows from ``support`` alone. A sketch of ``tracked`` items overstates a
    count by at most ``2.625 / tracked`` of the N rows. That bound is taken
    off, so a count is never above the true one and at most a fortieth of
    ``support * N`` below it. Every value with ``support * N`` rows is
    returned, and none below half of that. Null values are not counted.
    """
    tracked = math.ceil(100 / support)
    top = F.call_function("approx_top_k", F.col(col), F.lit(math.ceil(2 / support)), F.lit(tracked))
    found = (values.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull())
             .agg(top.alias("_top"), F.count(F.lit(1)).alias("_n"))
             .select("_n", F.inline("_top").alias(col, "_count")))
    count = F.col("_count") - F.floor(F.col("_n") * F.lit(2.625 / tracked))
    return (found.select(col, "_n", count.cast("bigint").alias("approx_count"))
            .where(F.col("approx_count") >= F.col("_n") * F.lit(support / 2))
            .select(col, "approx_count"))
