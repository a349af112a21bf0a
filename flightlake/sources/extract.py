"""Reading raw extracts.

An extract is read with an explicit all-text schema (no inference pass over
the data), and the values a CSV reader would read as missing are nulled in
one projection. Each row carries its position in the delivery stream so that
"first in file order" stays well defined after a distributed read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightlake.functions.text import READ_MISSING_TOKENS, null_missing
from flightlake.sources.tables import few_listing_tasks

# Bytes 0x80..0x9F that Windows-1252 maps to printable characters, in byte
# order, with undefined bytes (0x81, 0x8D, 0x8F, 0x90, 0x9D) kept as they are.
CP1252_HIGH = (
    "€\x81‚ƒ„…†‡ˆ‰Š‹Œ\x8dŽ\x8f"
    "\x90‘’“”•–—˜™š›œ\x9džŸ"
)
LATIN1_HIGH = "".join(chr(b) for b in range(0x80, 0xA0))

# URI scheme and authority, removed so that "file:///x" and "file:/x" compare equal.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Up to this many files, the table of their ranks (about 100 bytes a row) is sent to every task.
BROADCAST_FILES = 100_000


def text_schema(columns: Sequence[str]) -> StructType:
    """An all-string, nullable schema for the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str] | Mapping[str, str],
             encoding: str = "cp1252", order_col: str = "record_no",
             file_col: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files as text, null the missing tokens, add a position.

    ``columns`` is either the column names in file order, or a mapping from
    the expected header names to column names. With a mapping, each file's
    header must carry those names (a file with other headers fails the read)
    and the columns are renamed. ``cp1252`` is read as ISO-8859-1 and its
    0x80-0x9F range translated, since the CSV reader does not accept that
    charset name. Doubled quotes inside quoted fields are unescaped.

    Quoted fields may hold newlines, so one task reads a whole file. With
    ``multi_line=False`` no field may, and large files are split over tasks.

    ``order_col`` orders records by file path, then by place in the file; its
    values have gaps (see ``number_records``). ``file_col``, when given,
    receives the file name.
    """
    headers = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    located = _located_records(spark, path, headers, encoding, multi_line,
                               check_header=isinstance(columns, Mapping))
    # A split's records are fewer than its bytes, so positions of one split end before the next begins.
    position = F.col("_rank") * F.lit(1 << 40) + F.col("_start") + F.col("_row")
    names = [F.col("_file_name").alias(file_col)] if file_col else []
    return located.select(position.alias(order_col), *names, *headers.values())


def number_records(spark: SparkSession, path: str, columns: Mapping[str, str], stored: str,
                   encoding: str = "cp1252", order_col: str = "record_no",
                   file_col: str = "extract_name", multi_line: bool = True) -> DataFrame:
    """Like ``csv_scan``, with positions 1, 2, 3 and so on over all files.

    The parsed records are written to the folder ``stored`` first, since the places of
    records in their tasks may change when files are read again. Each split's
    offset is the number of records in the splits before it.
    """
    _located_records(spark, path, dict(columns), encoding, multi_line).write.parquet(stored)
    records = spark.read.parquet(stored)
    splits = records.groupBy("_rank", "_start").agg(F.min("_row").alias("_first"),
                                                    F.count(F.lit(1)).alias("_records"))
    before = Window.orderBy("_rank", "_start").rowsBetween(Window.unboundedPreceding, -1)  # a row per split
    shifts = splits.select("_rank", "_start", (F.coalesce(F.sum("_records").over(before), F.lit(0))
                                               - F.col("_first") + 1).alias("_shift"))
    return records.join(shifts, ["_rank", "_start"]).select(
        (F.col("_row") + F.col("_shift")).alias(order_col), F.col("_file_name").alias(file_col),
        *columns.values())


def _located_records(spark: SparkSession, path: str, headers: Mapping[str, str], encoding: str,
                     multi_line: bool, check_header: bool = True) -> DataFrame:
    """Parsed records with their file's rank and name, their split's start and their place in the task."""
    cp1252 = encoding.lower() in ("cp1252", "windows-1252")
    with few_listing_tasks(spark):
        raw = (spark.read.schema(text_schema(list(headers)))
               .option("header", True).option("enforceSchema", not check_header)
               .option("escape", '"').option("multiLine", multi_line)
               .option("encoding", "ISO-8859-1" if cp1252 else encoding)
               .option("mode", "PERMISSIVE")
               .csv(path))
    files = sorted(re.sub(SCHEME_PATTERN, "", f) for f in raw.inputFiles())
    ranks = spark.createDataFrame(list(enumerate(files)), "_rank long, _file string")
    if len(files) <= BROADCAST_FILES:
        ranks = F.broadcast(ranks)
    located = raw.select("*", F.regexp_replace("_metadata.file_path", SCHEME_PATTERN, "").alias("_file"),
                         F.col("_metadata.file_name").alias("_file_name"),
                         F.col("_metadata.file_block_start").alias("_start"),
                         (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_row"))
    values = []
    for src, dst in headers.items():
        text = F.col(f"`{src}`")
        if cp1252:
            text = F.translate(text, LATIN1_HIGH, CP1252_HIGH)
        values.append(null_missing(text, READ_MISSING_TOKENS).alias(dst))
    return located.join(ranks, "_file").select("_rank", "_file_name", "_start", "_row", *values)
