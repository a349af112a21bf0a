"""Data-quality profiles of the raw extract and the clean event table.

Raw profiles take the extract as delivered (every record, only the 31 source
columns) and treat a value as missing when it is null, empty or one of the
profile's missing-value tokens. Clean-table profiles count real nulls:
``UNKNOWN`` and 0 are values there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.numbers import NUMBER_PATTERN
from flightlake.functions.text import PROFILE_MISSING_TOKENS, READ_MISSING_TOKENS, is_missing, strip_text
from flightlake.operators import profile
from flightlake.plans.analyses import _sql_number, _sql_present
from flightlake.plans.schema import COUNT_COLUMNS, RAW_TABLE, SILVER_TABLE, SOURCE_COLUMNS
from flightlake.sources import tables

NUMERIC_COLUMNS = (*COUNT_COLUMNS, "latitude", "longitude")
# Columns of the clean table's completeness: the 31 event columns, the load
# time and the derived year and month of the event date (never the position).
SILVER_PROFILE_COLUMNS = (*SOURCE_COLUMNS, "created_at", "year", "month")


def _raw_missing(c: str):
    return is_missing(F.col(c), PROFILE_MISSING_TOKENS)


def _null(c: str):
    return F.col(c).isNull()


def schema_profile(raw: DataFrame) -> DataFrame:
    """Per source column: rows, columns, non-missing values and plain numbers.

    Missing is what a CSV reader would null, so that the profile describes the file as read.
    """
    cols = list(SOURCE_COLUMNS)
    stats = profile.per_column(raw, cols, {
        "rows": lambda c: F.count(F.lit(1)),
        "non_missing": lambda c: F.count_if(~is_missing(F.col(c), READ_MISSING_TOKENS)),
        # text matching the plain-number pattern always parses, so the match decides
        "numeric": lambda c: F.count_if(F.coalesce(strip_text(c).rlike(NUMBER_PATTERN), F.lit(False))),
    })
    return stats.select("column_name", F.col("rows").cast("bigint").alias("rows"),
                        F.lit(len(cols)).cast("int").alias("columns"),
                        F.col("non_missing").cast("bigint").alias("non_missing"),
                        F.col("numeric").cast("bigint").alias("numeric"))


SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(31 AS INTEGER) AS columns, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {READ_MISSING_TOKENS}) AS BIGINT) AS non_missing, "
    f"CAST(count(*) FILTER (WHERE ({_sql_number(c)}) IS NOT NULL) AS BIGINT) AS numeric "
    f"FROM accident_extract" for c in SOURCE_COLUMNS)


def numeric_summary(silver: DataFrame) -> DataFrame:
    """Descriptive statistics of the clean table's numeric columns."""
    return profile.numeric_summary(silver, list(NUMERIC_COLUMNS))


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, CAST(avg({c}) AS DOUBLE) AS mean, "
    f"CAST(stddev_samp({c}) AS DOUBLE) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, "
    f"CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS {c} FROM accident_events)" for c in NUMERIC_COLUMNS)


def categorical_summary(raw: DataFrame) -> DataFrame:
    """Per raw column: values present, distinct values, the mode and its count."""
    return profile.categorical_summary(raw, list(SOURCE_COLUMNS), _raw_missing)


CATEGORICAL_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT {c} AS value, count(*) AS n FROM accident_extract WHERE {_sql_present(c)} GROUP BY 1)
  SELECT '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
         CAST(count(*) AS BIGINT) AS distinct_values,
         (SELECT value FROM v ORDER BY n DESC, value ASC LIMIT 1) AS top,
         CAST(coalesce(max(n), 0) AS BIGINT) AS top_count FROM v)""" for c in SOURCE_COLUMNS)


def null_profile(raw: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` raw columns with most missing values, percentage and band."""
    return profile.null_profile(raw, list(SOURCE_COLUMNS), _raw_missing, k)


NULL_PROFILE_SQL = "WITH m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {_sql_present(c)}) AS missing, "
    f"count(*) AS rows FROM accident_extract" for c in SOURCE_COLUMNS) + """),
t AS (SELECT * FROM m WHERE missing > 0 ORDER BY missing DESC, column_name ASC LIMIT 15),
p AS (SELECT column_name, missing, CAST((20000 * missing + rows) // (2 * rows) AS DOUBLE) / 100.0 AS pct FROM t)
SELECT column_name, CAST(missing AS BIGINT) AS missing, pct AS missing_pct,
       CASE WHEN pct > 50 THEN 'critical' WHEN pct > 20 THEN 'high' WHEN pct > 5 THEN 'medium' ELSE 'low' END
       AS band
FROM p
"""


def null_counts(silver: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` clean-table columns with most nulls, zeros left out."""
    cols = [c for c in silver.columns if c != "source_row"]
    counts = profile.per_column(silver, cols, {"nulls": lambda c: F.count_if(_null(c))})
    return (counts.where(F.col("nulls") > 0)
            .orderBy(F.col("nulls").desc(), F.col("column_name").asc()).limit(k)
            .select("column_name", F.col("nulls").cast("bigint").alias("nulls")))


def _null_counts_sql(columns) -> str:
    return ("WITH n AS (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls "
        f"FROM accident_events" for c in columns)
        + ")\nSELECT * FROM n WHERE nulls > 0 ORDER BY nulls DESC, column_name ASC LIMIT 10")


NULL_COUNTS_SQL = _null_counts_sql((*SOURCE_COLUMNS, "created_at"))


def with_calendar(silver: DataFrame) -> DataFrame:
    """Silver plus the derived ``year`` and ``month`` of the event date."""
    return silver.withColumn("year", F.year("event_date")).withColumn("month", F.month("event_date"))


def completeness(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Total, filled and percent-filled cells for the raw and the clean layer."""
    raw_part = profile.completeness(raw, list(SOURCE_COLUMNS), _raw_missing)
    silver_part = profile.completeness(with_calendar(silver), list(SILVER_PROFILE_COLUMNS), _null)
    return (raw_part.select(F.lit("raw").alias("layer"), "*")
            .unionByName(silver_part.select(F.lit("silver").alias("layer"), "*")))


def _completeness_sql() -> str:
    raw_filled = " + ".join(f"count(*) FILTER (WHERE {_sql_present(c)})" for c in SOURCE_COLUMNS)
    silver_filled = " + ".join(f"count({c})" for c in SILVER_PROFILE_COLUMNS)
    return f"""
WITH r AS (SELECT 'raw' AS layer, count(*) * 31 AS total, {raw_filled} AS filled FROM accident_extract),
s AS (SELECT 'silver' AS layer, count(*) * 34 AS total, {silver_filled} AS filled
      FROM (SELECT *, year(event_date) AS year, month(event_date) AS month FROM accident_events)),
u AS (SELECT * FROM r UNION ALL SELECT * FROM s)
SELECT layer, CAST(total AS BIGINT) AS total_cells, CAST(filled AS BIGINT) AS filled_cells,
       CAST((20000 * filled + total) // (2 * total) AS DOUBLE) / 100.0 AS filled_pct FROM u
"""


COMPLETENESS_SQL = _completeness_sql()


def coordinate_coverage(silver: DataFrame) -> DataFrame:
    """Events with both coordinates against events lacking at least one (two rows)."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    counts = silver.agg(F.count_if(both).alias("with_coordinates"),
                        F.count_if(~both).alias("without_coordinates"))
    return counts.unpivot([], ["with_coordinates", "without_coordinates"], "coverage", "events") \
        .select("coverage", F.col("events").cast("bigint").alias("events"))


COORDINATE_COVERAGE_SQL = """
SELECT 'with_coordinates' AS coverage,
       CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS events
FROM accident_events
UNION ALL
SELECT 'without_coordinates', CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT)
FROM accident_events
"""


def approx_distinct_profile(raw: DataFrame) -> DataFrame:
    """HyperLogLog++ distinct-value estimates of every raw source column."""
    return profile.approx_distinct(raw, list(SOURCE_COLUMNS), _raw_missing)


def approx_numeric_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate quartiles of the clean table's numeric columns."""
    return profile.approx_quantiles(silver, list(NUMERIC_COLUMNS))


def heavy_hitter_makes(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Raw maker texts holding at least ``support`` of the records that name a maker."""
    makes = raw.select(F.when(~_raw_missing("make"), F.col("make")).alias("make"))
    return profile.heavy_hitters(makes, "make", support)


# ---------------------------------------------------------------- runners


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, RAW_TABLE, list(SOURCE_COLUMNS))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, SILVER_TABLE)


def run_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return schema_profile(_raw(spark, folder))


def run_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_summary(_silver(spark, folder))


def run_categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    return categorical_summary(_raw(spark, folder))


def run_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(_raw(spark, folder))


def run_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(_silver(spark, folder))


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return completeness(_raw(spark, folder), _silver(spark, folder))


def run_coordinate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_coverage(_silver(spark, folder))


def run_approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_profile(_raw(spark, folder))


def run_approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_numeric_quantiles(_silver(spark, folder))


def run_heavy_hitter_makes(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_makes(tables.read_table(spark, folder, RAW_TABLE, ["make"]))
