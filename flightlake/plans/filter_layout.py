"""One stored copy of the clean table in which every common dashboard filter skips rows.

Rows lie along a space-filling curve over all filter columns, in small Parquet pages. A reader
compares a filter with each page's least and greatest values and skips the pages that cannot match.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightlake.plans.schema import SILVER_TABLE
from flightlake.sources import tables

#: Each filter as inclusive ranges (column, least, greatest); None leaves a side open.
DASHBOARD_FILTERS = {
    "date": [("event_date", dt.date(2001, 1, 1), dt.date(2001, 12, 31))],
    "country": [("country", "Tamsk", "Tamsk")],
    "make": [("make", "Wren", "Wren")],
    "model": [("model", "AE-370", "AE-370")],
    "severity": [("injury_severity", "Incident", "Incident")],
    "deaths": [("total_fatal_injuries", 1, None)],
    "area": [("latitude", 30, 40), ("longitude", 0, 20)],
}
#: Columns of the curve; the first ones are told apart in the smallest tables too.
CURVE_COLUMNS = ("injury_severity", "latitude", "make", "country", "event_date", "model", "longitude", "total_fatal_injuries")
#: Each column's values are cut into up to this many parts of about equal size.
PARTS = 16
#: A table is cut into about this many pages, unless they would leave the bounds on their rows.
PAGES = 512
PAGE_ROWS = (64, 5000)


def _as_number(df: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; texts count by their first seven bytes."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        digits = F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(digits, 16, 10).cast("long")
    return F.unix_date(value) if df.schema[column].dataType.typeName() == "date" else value.cast("double")


def write_filter_layout(df: DataFrame, path: str) -> int:
    """Store ``df`` along the curve; return the rows per page.

    Limits between the parts come from one pass of approximate percentiles. They shape the layout
    only: every row is stored, and nulls lie with the least values.
    """
    shares = [k / PARTS for k in range(1, PARTS)]
    numbers = {c: _as_number(df, c) for c in CURVE_COLUMNS}
    limits = df.agg(F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(n, shares, 1000).alias(c) for c, n in numbers.items()]).first()
    page_rows = min(max(limits["rows"] // PAGES, PAGE_ROWS[0]), PAGE_ROWS[1])

    placed, bits = df, []
    for rank, (column, number) in enumerate(numbers.items()):
        ends = sorted(set(limits[column] or []))  # a frequent value ends several parts
        placed = placed.withColumn(f"_part_{column}", reduce(Column.__add__, [F.when(number > end, 1).otherwise(0) for end in ends], F.lit(0)))
        width = len(ends).bit_length()
        bits += [(turn, rank, F.getbit(f"_part_{column}", F.lit(width - 1 - turn)).cast("string")) for turn in range(width)]
    place = F.concat(F.lit(""), *[bit for _, _, bit in sorted(bits, key=lambda b: b[:2])])
    (placed.withColumn("_place", place).repartitionByRange("_place", *CURVE_COLUMNS)
     .sortWithinPartitions("_place", *CURVE_COLUMNS).select(df.columns)
     .write.option("parquet.page.row.count.limit", page_rows).option("parquet.page.size.row.check.min", page_rows).parquet(path))
    return page_rows


def _all(conditions: list[Column]) -> Column:
    return F.coalesce(reduce(Column.__and__, conditions), F.lit(False))


def matches(ranges: list[tuple]) -> Column:
    """Whether a row lies in all ranges; null never does."""
    return _all([F.col(c) >= F.lit(low) for c, low, _ in ranges] + [F.col(c) <= F.lit(high) for c, _, high in ranges if high is not None])


def filter_read_costs(stored: DataFrame, page_rows: int, filters: dict[str, list[tuple]] | None = None) -> DataFrame:
    """Per filter: rows that match, rows stored, and rows in the pages that the filter cannot skip."""
    filters = filters or DASHBOARD_FILTERS
    columns = sorted({c for ranges in filters.values() for c, _, _ in ranges})
    page = F.floor(F.col("_metadata.row_index") / page_rows)
    pages = (stored.select(F.col("_metadata.file_path").alias("_file"), page.alias("_page"), *columns).groupBy("_file", "_page")
             .agg(F.count(F.lit(1)).alias("rows"),
                  *[F.min(c).alias(f"least_{c}") for c in columns], *[F.max(c).alias(f"greatest_{c}") for c in columns],
                  *[F.count_if(matches(ranges)).alias(f"matches_{name}") for name, ranges in filters.items()]))

    def read(ranges: list[tuple]) -> Column:
        return _all([F.col(f"greatest_{c}") >= F.lit(low) for c, low, _ in ranges]
                    + [F.col(f"least_{c}") <= F.lit(high) for c, _, high in ranges if high is not None])

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    costs = [F.struct(F.lit(name).alias("filter_name"), total(f"matches_{name}").alias("matches"), total("rows").alias("rows_stored"),
                      total(F.when(read(ranges), F.col("rows"))).alias("rows_read")) for name, ranges in filters.items()]
    return pages.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))


def run_filter_read_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the folder's event table for its filters in the shared work folder; report what each reads."""
    path = os.path.join(tables.shared_work_dir(spark), "silver_by_filters")
    page_rows = write_filter_layout(tables.read_table(spark, folder, SILVER_TABLE), path)
    return filter_read_costs(spark.read.parquet(path), page_rows)
