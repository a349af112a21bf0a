"""Filters, de-duplication, keyed dimensions and joins.

Design notes for large inputs:

- ``keep_first`` is an aggregation (minimum of a struct led by the order
  column), not a window, so Spark combines rows map-side and a key holding a
  third of all rows never lands whole in one task.
- Dimension keys are the first-appearance position of each tuple. They are
  unique (each input row belongs to one tuple, and positions are unique),
  repeatable across runs, and need no global ordering or single-partition
  numbering step.
- Joins state the logical intent only; adaptive execution picks broadcast
  versus sort-merge from measured sizes and splits skewed partitions.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.sources import tables

# ---------------------------------------------------------------- filters


def filter_known(df: DataFrame, col: str, sentinel: str = "UNKNOWN") -> DataFrame:
    """Rows whose ``col`` is not null and not exactly ``sentinel``."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel)))


def filter_non_empty(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is neither null nor the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return df.where(cond)


def filter_any_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any listed column."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def having_min_count(df: DataFrame, count_col: str, n: int) -> DataFrame:
    """Groups of strictly more than ``n`` rows."""
    return df.where(F.col(count_col) > F.lit(n))


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns, renamed, in mapping order; a missing column is an error.

    Source names may contain dots (``Event.Id``); they are quoted, not read
    as struct fields.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


# ---------------------------------------------------------------- de-duplication


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    Rows with equal ``order`` must be identical (exact copies), so the choice
    is deterministic whatever the input order or partitioning.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *others]])
            .select(*df.columns))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Scalar: rows that ``keep_first`` removes."""
    return df.agg(F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).scalar()


# ---------------------------------------------------------------- star schema


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows 1, 2, ... by ``order``, which must tell all rows apart.

    Rows are sorted in ranges and numbered inside each; a table of one row per
    range gives each its offset. The sorted rows are stored first, because the
    bounds of the ranges are sampled anew whenever the sort runs. They are
    stored by column, so later steps read only the columns that they use. The
    offsets are stored too, or each of those steps would count all rows again.
    The numbers themselves do not depend on the bounds, so reruns repeat them.
    """
    low_bits = (1 << 33) - 1  # the part of the id that counts rows of a partition
    spark = df.sparkSession
    stored = tables.shared_work_dir(spark)
    rows_path, offsets_path = os.path.join(stored, "rows"), os.path.join(stored, "offsets")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_range", F.spark_partition_id())
     .withColumn(name, F.monotonically_increasing_id().bitwiseAND(low_bits) + 1)
     .write.parquet(rows_path))
    ranged = spark.read.parquet(rows_path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
     .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
     .write.parquet(offsets_path))
    return (ranged.join(F.broadcast(spark.read.parquet(offsets_path)), "_range")
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_range", "_offset"))


def build_dimension(df: DataFrame, attrs: Sequence[str], order: str, key: str) -> DataFrame:
    """Distinct ``attrs`` tuples (null equals null) keyed by first appearance.

    ``key`` is the smallest ``order`` value among the rows of each tuple.
    Output columns: ``key`` followed by ``attrs``, ordered by ``key`` when
    sorted.
    """
    return (df.groupBy(*attrs).agg(F.min(order).cast("bigint").alias(key))
            .select(key, *attrs))


def lookup_key(df: DataFrame, dim: DataFrame, attrs: Sequence[str], key: str) -> DataFrame:
    """Attach ``dim[key]`` to each row of ``df`` by its natural key.

    A left join in which null matches null on every attribute, so rows with
    missing coordinates or codes still find their tuple. The dimension side
    is renamed so that a dimension derived from ``df`` itself joins without
    ambiguity.
    """
    renamed = dim.select(F.col(key), *[F.col(a).alias(f"_d_{a}") for a in attrs])
    cond = [df[a].eqNullSafe(renamed[f"_d_{a}"]) for a in attrs]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_d_{a}" for a in attrs])


def star_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Many-to-one join of the fact to one dimension on its surrogate key."""
    return fact.join(dim, key, how)


def keep_top_groups(df: DataFrame, col: str, k: int, count_name: str = "_n") -> DataFrame:
    """Rows whose ``col`` value is among the ``k`` most frequent (ties to smaller value).

    The top-k list holds at most ``k`` rows, a proven bound, so it is
    broadcast into a semi-join.
    """
    top = (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
           .orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k).select(col))
    return df.join(F.broadcast(top), col, "left_semi")
