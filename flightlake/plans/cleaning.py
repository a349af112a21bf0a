"""The cleaning job: raw extract records to the typed, de-duplicated event table.

One projection applies every column rule; one aggregation keyed by the
cleaned event id keeps each event's first record in delivery order. Nothing
is collected to the driver and no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightlake.functions.dates import parse_date
from flightlake.functions.numbers import coerce_coordinate, coerce_double, coerce_int
from flightlake.functions.text import (
    PROFILE_MISSING_TOKENS, READ_MISSING_TOKENS, UNICODE_WHITESPACE, UNKNOWN, UNKNOWN_TOKENS,
    is_missing, normalize_unknown, null_missing, parse_flag, strip_qualifier, strip_text, truncate_text,
)
from flightlake.operators.profile import missing_counts, per_column
from flightlake.operators.relational import filter_any_null, keep_first
from flightlake.plans.schema import (
    CLEAN_SCHEMA, COORDINATE_BOUNDS, FILE_COLUMN, SOURCE_HEADERS, COUNT_COLUMNS, DATE_COLUMNS,
    ORDER_COLUMN, RAW_TABLE, RAW_TEXT_COLUMNS, SILVER_SCHEMA, SILVER_TABLE, SOURCE_COLUMNS, TEXT_WIDTHS,
)
from flightlake.sources import tables
from flightlake.sources.extract import csv_scan, number_records, text_schema


def extract_schema() -> StructType:
    """Schema of a stored extract: position, file name, 31 text columns."""
    text = text_schema([FILE_COLUMN, *SOURCE_COLUMNS])
    return StructType([StructField(ORDER_COLUMN, LongType(), True), *text.fields])


def read_delivery(spark: SparkSession, path: str, encoding: str = "cp1252", multi_line: bool = True) -> DataFrame:
    """Read delivered CSV extract files (original headers) as the raw extract.

    Every file must carry the 31 source headers; columns are renamed to the
    snake-case names, missing-value tokens are nulled, and each record gets
    its position in the delivery (``record_no``) and its file name
    (``extract_name``). Set ``multi_line=False`` if no field holds a newline:
    large files are then read by several tasks.
    """
    return csv_scan(spark, path, SOURCE_HEADERS, encoding=encoding, order_col=ORDER_COLUMN,
                    file_col=FILE_COLUMN, multi_line=multi_line)


def store_delivery(spark: SparkSession, path: str, stored: str, encoding: str = "cp1252",
                   multi_line: bool = True) -> DataFrame:
    """The raw extract of delivered CSV files, its records numbered from 1 in file order.

    The parsed records are kept in the new folder ``stored``.
    """
    return number_records(spark, path, SOURCE_HEADERS, stored, encoding=encoding, order_col=ORDER_COLUMN,
                          file_col=FILE_COLUMN, multi_line=multi_line)


def strip_column(name: str, raw: Column) -> Column:
    """The raw text of one source column without the white space and qualifier that its rule ignores."""
    if name == "injury_severity":
        return strip_qualifier(raw)
    return strip_text(raw) if name in TEXT_WIDTHS or name in COUNT_COLUMNS or name in COORDINATE_BOUNDS else raw


def clean_column(name: str, raw: Column, stripped: bool = False) -> Column:
    """The cleaning rule of one source column, applied to its raw text, or to what ``strip_column`` left of it."""
    text = raw if stripped else strip_column(name, raw)
    if name in TEXT_WIDTHS:
        return truncate_text(normalize_unknown(text, stripped=True), TEXT_WIDTHS[name])
    if name in DATE_COLUMNS:
        return parse_date(text)
    if name in COUNT_COLUMNS:
        return coerce_int(text, stripped=True)
    if name in COORDINATE_BOUNDS:
        return coerce_coordinate(text, COORDINATE_BOUNDS[name], stripped=True)
    if name == "amateur_built":
        return parse_flag(raw)
    return raw


def clean_event_id() -> Column:
    """The cleaned event id of a raw record, for steps that need no other field."""
    return clean_column("event_id", null_missing(F.col("event_id").cast("string"), READ_MISSING_TOKENS))


def clean_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed, normalised row per raw record (repeats kept).

    Missing-value tokens are nulled first (as a CSV reader would), then each
    column gets its rule: text is trimmed, unknown tokens become ``UNKNOWN``
    and values are cut to their width (severity first loses any
    ``(count)`` qualifier); dates parse per value in three layouts; counts
    truncate toward zero with junk as 0; coordinates outside their range
    become null; the amateur flag is a yes/true test. ``airport_code`` is
    kept as delivered. The columns named in ``keep`` follow unchanged.

    Texts are stripped in a projection of their own, as the rules use them more than once. Both dates
    are parsed as one array: the rule written out for each makes that step too long for the JVM to compile.
    """
    values = {name: null_missing(F.col(name).cast("string"), READ_MISSING_TOKENS) for name in SOURCE_COLUMNS}
    texts = [strip_column(name, values[name]).alias(name) for name in SOURCE_COLUMNS if name not in DATE_COLUMNS]
    dates = F.transform(F.array(*[values[name] for name in DATE_COLUMNS]), lambda text: parse_date(text))
    cleaned = [F.get("_dates", F.lit(DATE_COLUMNS.index(name))) if name in DATE_COLUMNS
               else clean_column(name, F.col(name), stripped=True) for name in SOURCE_COLUMNS]
    return (raw.select(F.col(ORDER_COLUMN).cast("bigint").alias(ORDER_COLUMN), *texts, dates.alias("_dates"), *keep)
            .select(ORDER_COLUMN, *[value.cast(CLEAN_SCHEMA[name].dataType).alias(name)
                                    for name, value in zip(SOURCE_COLUMNS, cleaned, strict=True)], *keep))


def first_records(clean: DataFrame) -> DataFrame:
    """One row per cleaned event id: its record with the smallest position."""
    return keep_first(clean, ["event_id"], ORDER_COLUMN)


def to_silver(first: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Rename the position to ``source_row``, stamp the load time, fix the schema."""
    return (first.withColumn("created_at", F.lit(loaded_at).cast("timestamp_ntz"))
            .withColumnRenamed(ORDER_COLUMN, "source_row")
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields]))


def raw_to_silver(raw: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The whole cleaning transformation (lazy): clean, keep first, stamp.

    ``loaded_at`` is one literal for the whole run, so every row (and every
    retried task) carries the same load time.
    """
    stamp = loaded_at or _dt.datetime.now().replace(microsecond=0)
    return to_silver(first_records(clean_fields(raw)), stamp)


def load_audit(raw: DataFrame) -> DataFrame:
    """Rows read, duplicates removed, rows loaded and coordinate checks (one row).

    One pass over the raw records: the de-duplicating aggregation also counts
    each event's records, and the group sizes add up to the rows read.
    """
    clean = clean_fields(raw)
    per_event = clean.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.min_by("latitude", ORDER_COLUMN).alias("latitude"),
        F.min_by("longitude", ORDER_COLUMN).alias("longitude"))
    lat, lon = F.col("latitude"), F.col("longitude")
    return per_event.agg(
        F.coalesce(F.sum("_records"), F.lit(0)).cast("bigint").alias("rows_read"),
        (F.coalesce(F.sum("_records"), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
        .alias("duplicates_removed"),
        F.count(F.lit(1)).cast("bigint").alias("rows_loaded"),
        F.count(lat).cast("bigint").alias("valid_latitudes"),
        F.count(lon).cast("bigint").alias("valid_longitudes"),
        F.count_if(lat.isNull()).cast("bigint").alias("missing_latitudes"),
        F.count_if(lat.isNull() | lon.isNull()).cast("bigint").alias("missing_either"))


def missing_coordinate_sample(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` events by id that lack a latitude or longitude."""
    cols = ["event_id", "event_date", "location", "country", "latitude", "longitude"]
    return (filter_any_null(silver.select(*cols), ["latitude", "longitude"])
            .orderBy(F.col("event_id").asc()).limit(n))


def layer_null_comparison(raw: DataFrame) -> DataFrame:
    """Per source column: missing raw values beside unknown values after cleaning.

    ``raw_missing`` counts raw rows whose value is missing; ``silver_unknown``
    counts cleaned events (first records) whose value is null or
    ``UNKNOWN``, or, for counts, whose kept raw value was missing or not a
    number and so became 0. The flags of a record travel as bits of one
    number, which keeps the grouping by event free of sorts.
    """
    flags = []
    for bit, name in enumerate(SOURCE_COLUMNS):
        value = null_missing(F.col(name).cast("string"), READ_MISSING_TOKENS)
        cleaned = clean_column(name, value)
        if name in COUNT_COLUMNS:
            unknown = coerce_double(value).isNull()
        elif name in TEXT_WIDTHS or name in RAW_TEXT_COLUMNS:
            unknown = cleaned.isNull() | (cleaned == F.lit(UNKNOWN))
        else:
            unknown = cleaned.isNull()
        flags.append(F.when(unknown, F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    first = (raw.select(clean_event_id().alias("_id"), F.col(ORDER_COLUMN).cast("bigint").alias(ORDER_COLUMN),
                        reduce(add, flags).alias("_flags"))
             .groupBy("_id").agg(F.min_by("_flags", ORDER_COLUMN).alias("_flags")))
    silver = per_column(first, SOURCE_COLUMNS, {
        "silver_unknown": lambda c: F.count_if(F.getbit("_flags", F.lit(SOURCE_COLUMNS.index(c))) == 1),
        "silver_rows": lambda c: F.count(F.lit(1))})
    missing = missing_counts(raw, SOURCE_COLUMNS,
                             lambda c: is_missing(F.col(c).cast("string"), PROFILE_MISSING_TOKENS))
    return missing.join(silver, "column_name").select(
        "column_name", F.col("missing").cast("bigint").alias("raw_missing"),
        F.col("silver_unknown").cast("bigint").alias("silver_unknown"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"))


def merge_new_events(silver: DataFrame, raw: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Silver plus the events of ``raw`` whose cleaned id it does not hold yet.

    Stored events are never replaced. New events are the cleaning job's first
    records, stamped with the merge time. Running the merge again on its own
    result adds nothing.
    """
    incoming = raw_to_silver(raw, loaded_at)
    new = incoming.join(silver.select("event_id"), "event_id", "left_anti")
    return silver.unionByName(tables.conform(new, silver.schema))


# ---------------------------------------------------------------- jobs


def write_silver(spark: SparkSession, raw: DataFrame, silver_path: str,
                 loaded_at: _dt.datetime | None = None) -> dict:
    """Run the cleaning job and overwrite the silver table at ``silver_path``.

    A full refresh: a rerun after a stop replaces the table, never appends.
    Returns the load report (rows read, duplicates removed, rows loaded), which
    is also stored beside the table, in ``<silver_path>_load_report``.
    """
    tables.overwrite(raw_to_silver(raw, loaded_at), silver_path)
    rows_read = raw.count()
    rows_loaded = spark.read.parquet(silver_path).count()
    report = {"rows_read": rows_read, "duplicates_removed": rows_read - rows_loaded,
              "rows_loaded": rows_loaded}
    tables.overwrite(spark.createDataFrame([tuple(report.values())], list(report)),
                     silver_path.rstrip("/") + "_load_report")
    return report


def merge_into_silver(spark: SparkSession, silver_path: str, raw: DataFrame,
                      loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Insert events not yet present into the stored silver table, in place.

    Only ids absent from the table are appended, so a rerun is a no-op. New
    rows take the stored table's column types. They are staged in full
    before the append, so the append (one commit) never reads the table it
    is writing to.
    """
    stored = spark.read.parquet(silver_path)
    new = (raw_to_silver(raw, loaded_at)
           .join(stored.select("event_id"), "event_id", "left_anti"))
    new = tables.conform(new, stored.schema)
    staged_path = tables.shared_work_dir(spark)
    tables.overwrite(new, staged_path)
    tables.append(spark.read.parquet(staged_path), silver_path)
    return spark.read.parquet(silver_path)


def run_clean_fields(spark: SparkSession, folder: str) -> DataFrame:
    return clean_fields(tables.read_table(spark, folder, RAW_TABLE))


def run_raw_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the folder's extract into a silver table written to the shared work folder."""
    path = tables.shared_work_dir(spark) + "/silver"
    raw = spark.read.schema(extract_schema()).parquet(tables.table_path(folder, RAW_TABLE))
    write_silver(spark, raw, path)
    return spark.read.parquet(path)


def run_raw_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return load_audit(tables.read_table(spark, folder, RAW_TABLE))


def run_missing_coordinate_sample(spark: SparkSession, folder: str) -> DataFrame:
    return missing_coordinate_sample(tables.read_table(spark, folder, SILVER_TABLE))


def run_layer_null_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return layer_null_comparison(tables.read_table(spark, folder, RAW_TABLE))


def run_silver_merge_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the folder's event table to the work folder, then merge the extract into it."""
    path = tables.shared_work_dir(spark) + "/silver"
    tables.overwrite(tables.read_table(spark, folder, SILVER_TABLE), path)
    merged = merge_into_silver(spark, path, tables.read_table(spark, folder, RAW_TABLE))
    return tables.conform(merged, SILVER_SCHEMA).withColumn("created_at", F.col("created_at").cast("timestamp"))



# ---------------------------------------------------------------- DuckDB statements

def _sql_literal_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_clean_column(name: str) -> str:
    ws = UNICODE_WHITESPACE.replace("'", "''")
    raw = f"CASE WHEN {name} IS NULL OR {name} IN ({_sql_literal_list(READ_MISSING_TOKENS)}) THEN NULL ELSE {name} END"
    trimmed = f"trim({raw}, '{ws}')"
    number = (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              f"THEN TRY_CAST({trimmed} AS DOUBLE) END")
    if name in TEXT_WIDTHS:
        source = f"trim(split_part({trimmed}, '(', 1), '{ws}')" if name == "injury_severity" else trimmed
        norm = (f"CASE WHEN {source} IS NULL OR lower({source}) IN ({_sql_literal_list(UNKNOWN_TOKENS)}) "
                f"THEN 'UNKNOWN' ELSE {source} END")
        return f"substring({norm}, 1, {TEXT_WIDTHS[name]})"
    if name in DATE_COLUMNS:
        return (f"CAST(coalesce(try_strptime({raw}, '%Y-%m-%d'), try_strptime({raw}, '%d-%m-%Y'), "
                f"try_strptime({raw}, '%d/%m/%Y')) AS DATE)")
    if name in COUNT_COLUMNS:
        return f"coalesce(TRY_CAST(trunc({number}) AS INTEGER), 0)"
    if name in COORDINATE_BOUNDS:
        return f"CASE WHEN abs({number}) <= {COORDINATE_BOUNDS[name]} THEN TRY_CAST({trimmed} AS DECIMAL(10,6)) END"
    if name == "amateur_built":
        return f"coalesce(lower({raw}) IN ('yes', 'y', 'true', '1'), false)"
    return raw


CLEAN_FIELDS_SQL = ("SELECT CAST(record_no AS BIGINT) AS record_no, "
                    + ", ".join(f"{_sql_clean_column(c)} AS {c}" for c in SOURCE_COLUMNS)
                    + " FROM accident_extract")

RAW_LOAD_AUDIT_SQL = f"""
WITH c AS ({CLEAN_FIELDS_SQL}),
s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_no) = 1)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM c) AS rows_read,
       (SELECT CAST(count(*) AS BIGINT) FROM c) - CAST(count(*) AS BIGINT) AS duplicates_removed,
       CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(latitude) AS BIGINT) AS valid_latitudes,
       CAST(count(longitude) AS BIGINT) AS valid_longitudes,
       CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS missing_latitudes,
       CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT) AS missing_either
FROM s
"""

MISSING_COORDINATE_SAMPLE_SQL = """
SELECT event_id, event_date, location, country, latitude, longitude FROM accident_events
WHERE latitude IS NULL OR longitude IS NULL ORDER BY event_id ASC LIMIT 5
"""


def _sql_layer_flags() -> str:
    present_list = _sql_literal_list(PROFILE_MISSING_TOKENS)
    ws = UNICODE_WHITESPACE.replace("'", "''")
    cols = []
    for c in SOURCE_COLUMNS:
        cleaned = _sql_clean_column(c)
        if c in COUNT_COLUMNS:
            raw = (f"CASE WHEN {c} IS NULL OR {c} IN ({_sql_literal_list(READ_MISSING_TOKENS)}) "
                   f"THEN NULL ELSE {c} END")
            t = f"trim({raw}, '{ws}')"
            unknown = (f"NOT coalesce(regexp_full_match({t}, "
                       f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)")
        elif c in TEXT_WIDTHS or c in RAW_TEXT_COLUMNS:
            unknown = f"({cleaned}) IS NULL OR ({cleaned}) = 'UNKNOWN'"
        else:
            unknown = f"({cleaned}) IS NULL"
        cols.append(f"({c} IS NULL OR {c} IN ({present_list})) AS raw_{c}")
        cols.append(f"({unknown}) AS silver_{c}")
    return (f"SELECT record_no, {_sql_clean_column('event_id')} AS id, " + ", ".join(cols)
            + " FROM accident_extract")


LAYER_NULL_COMPARISON_SQL = (
    f"WITH f AS ({_sql_layer_flags()}),\n"
    "k AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, "
        f"(SELECT CAST(count(*) FILTER (WHERE raw_{c}) AS BIGINT) FROM f) AS raw_missing, "
        f"(SELECT CAST(count(*) FILTER (WHERE silver_{c}) AS BIGINT) FROM k) AS silver_unknown, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM k) AS silver_rows"
        for c in SOURCE_COLUMNS))
