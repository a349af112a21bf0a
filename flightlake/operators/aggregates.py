"""Frequency tables, top-k, shares, cross-tabs and summary statistics.

Every operator is a declarative DataFrame plan. Grouped aggregations get
Spark's partial (map-side) aggregation, so a hot key costs one combined row
per task, never a single oversized task. Totals needed by every output row
are scalar subqueries (``DataFrame.scalar()``), never cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.numbers import percent


def value_counts(df: DataFrame, col: Column | str, name: str, count_name: str = "events",
                 drop_nulls: bool = False) -> DataFrame:
    """Rows per value of ``col``, output as (``name``, ``count_name``)."""
    c = F.col(col) if isinstance(col, str) else col
    keyed = df.select(c.alias(name))
    if drop_nulls:
        keyed = keyed.where(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smaller key.

    Planned as ``TakeOrderedAndProject``: each task keeps its own ``k`` best
    rows, so only ``k`` rows per task reach the final merge.
    """
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last()).limit(k)


def dense_rank_top(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose ``measure`` is among the ``k`` largest distinct values.

    Equivalent to ``dense_rank() <= k`` over the whole frame, without a
    single-partition window: the ``k`` largest distinct values are found by a
    distributed top-k, and their minimum becomes a scalar filter.
    """
    distinct_values = df.select(F.col(measure).alias("_v")).distinct()
    kth = (distinct_values.orderBy(F.col("_v").desc()).limit(k)
           .agg(F.min("_v")))
    return df.where(F.col(measure) >= kth.scalar())


def with_share(df: DataFrame, count_col: str, base: DataFrame | None = None,
               name: str = "share_pct") -> DataFrame:
    """Add ``100 * count / total`` rounded half away from zero to 2 places.

    ``base`` is the frame whose row count is the total (all rows); without it
    the total is the sum of ``count_col`` over ``df`` (the values shown).
    """
    if base is None:
        total = df.agg(F.sum(count_col)).scalar()
    else:
        total = base.agg(F.count(F.lit(1))).scalar()
    return df.withColumn(name, percent(F.col(count_col), total))


def conditional_counts(df: DataFrame, keys: Sequence[str], cases: dict[str, Column]) -> DataFrame:
    """Per group, the rows meeting each named condition (0 when none)."""
    return df.groupBy(*keys).agg(*[F.count_if(cond).alias(name) for name, cond in cases.items()])


def crosstab(df: DataFrame, row: str, col: str, values: dict[str, str]) -> DataFrame:
    """Two-way counts of ``row`` by chosen ``col`` values; absent cells are 0.

    ``values`` maps each output column name to the ``col`` value it counts.
    Rows with a null ``row`` key are dropped. Only row keys with at least one
    counted value appear.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isin(list(values.values())))
    return conditional_counts(kept, [row], {n: F.col(col) == F.lit(v) for n, v in values.items()})


def measure_totals(df: DataFrame, cols: Sequence[str], total_type: str = "bigint") -> DataFrame:
    """Sum each column (nulls skipped, 0 when none); one row per column."""
    sums = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(total_type).alias(c) for c in cols])
    return sums.unpivot([], list(cols), "measure", "total")


def mean_group_size(counts: DataFrame, count_col: str = "events") -> Column:
    """Scalar mean of a count column over the observed groups."""
    return counts.agg(F.avg(F.col(count_col).cast("double"))).scalar()


def peak_flag(counts: DataFrame, key: str, measure: str, name: str = "is_peak") -> DataFrame:
    """Flag the single row with the largest measure; ties go to the lowest key."""
    peak_key = counts.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(1).select(key)
    return counts.withColumn(name, F.coalesce(F.col(key) == peak_key.scalar(), F.lit(False)))


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per ``key``.

    n_years (rows), linearly interpolated q1, median and q3, mean, iqr,
    whiskers at the furthest values within 1.5 IQR of the box (never inside
    it) and the number of values beyond the whiskers. Exact percentiles keep
    each group's values in memory, which suits groups of bounded size such as
    calendar periods.
    """
    q = F.percentile(F.col(value).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = (df.groupBy(key)
             .agg(F.count(F.lit(1)).alias("n_years"), q.alias("_q"),
                  F.avg(F.col(value).cast("double")).alias("mean"))
             .select(key, "n_years",
                     F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"), "mean")
             .withColumn("iqr", F.col("q3") - F.col("q1"))
             .withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("iqr"))
             .withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("iqr")))
    v = F.col(value).cast("double")
    fences = (df.select(key, v.alias("_v")).join(stats.select(key, "_lo", "_hi"), key)
              .groupBy(key)
              .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("_wlo"),
                   F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("_whi"),
                   F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")))
                   .alias("outliers")))
    return (stats.join(fences, key)
            .select(key, "n_years", "q1", "median", "q3", "mean", "iqr",
                    F.least(F.col("_wlo"), F.col("q1")).alias("whisker_low"),
                    F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_high"),
                    F.col("outliers").cast("bigint").alias("outliers")))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = slope * x + intercept`` with fitted values.

    Adds ``fitted``, ``slope``, ``intercept`` and ``direction`` ('falling'
    when the slope is negative, else 'rising'); all null with fewer than two
    distinct ``x`` values.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    fit = df.agg(F.regr_slope(yd, xd).alias("slope"), F.regr_intercept(yd, xd).alias("intercept"))
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    return (df.withColumn("slope", slope).withColumn("intercept", intercept)
            .withColumn("fitted", F.col("slope") * xd + F.col("intercept"))
            .withColumn("direction", F.when(F.col("slope") < 0, F.lit("falling"))
                        .when(F.col("slope").isNotNull(), F.lit("rising"))))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, in long form (col_a, col_b, corr).

    Rows with a null in any listed column are dropped first. Each coefficient
    is the sample covariance over the product of sample standard deviations,
    null when either column is constant or fewer than two rows remain; the
    diagonal is exactly 1 unless null. All pairs come from one aggregation
    pass.
    """
    cols = list(cols)
    kept = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = [F.stddev_samp(c).alias(f"sd:{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs += [F.covar_samp(a, b).alias(f"cv:{a}:{b}") for a, b in pairs]
    stats = kept.agg(*aggs)
    cells = []
    for a in cols:
        for b in cols:
            sd_a, sd_b = F.col(f"`sd:{a}`"), F.col(f"`sd:{b}`")
            valid = (sd_a > 0) & (sd_b > 0)
            if a == b:
                value = F.when(valid, F.lit(1.0))
            else:
                lo, hi = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                value = F.when(valid, F.try_divide(F.col(f"`cv:{lo}:{hi}`"), sd_a * sd_b))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  value.cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*cells)))
