"""Splitting delimited files into records with many tasks per file.

A quoted field may hold line ends, so where a record starts depends on all text before it. Each
line is therefore read twice, as if it began outside and inside a quoted field. That makes it a
step between two states, and steps combine over any range of lines: first inside each split of
a file, then over the splits (one row each), so every line learns its state without one task
reading the whole file. Everything runs as built-in expressions.

Rules: fields are separated by commas. A field that starts with a quote ends at the next single
quote; doubled quotes inside stand for one, and text after the closing quote belongs to the
field. Other quotes are plain text. A quoted field that is never closed runs to the end of
the file. Lines end in LF or CRLF, and an empty line is no record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions.text import READ_MISSING_TOKENS, null_missing
from flightlake.sources.extract import CP1252_HIGH, LATIN1_HIGH
from flightlake.sources.tables import few_listing_tasks

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# A field after its comma: quoted and closed, quoted to the end, plain, or empty.
_FIELD = rf'(?s),({_QUOTED}(?:"[^,]*+|\z)|[^",][^,]*+|)'
_ENDS_INSIDE = rf'(?s)^(?:,(?:{_QUOTED}"[^,]*+|[^",][^,]*+|(?=,)))*+,{_QUOTED}\z'

# Positions per block when records are numbered: few enough for a window to hold a block in memory.
BLOCK_POSITIONS = 4000


def _ends_inside(line: Column) -> Column:
    return F.concat(F.lit(","), line).rlike(_ENDS_INSIDE).cast("int")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, the start of their split and their place in it, and the quote state before each."""
    text = F.translate(F.decode(F.col("value").cast("binary"), "ISO-8859-1"), LATIN1_HIGH, CP1252_HIGH)
    with few_listing_tasks(spark):
        delivered = spark.read.option("lineSep", "\n").text(path)
    lines = delivered.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), text.alias("line"))
    outside, inside = _ends_inside(F.col("line")), _ends_inside(F.concat(F.lit('"'), F.col("line")))
    # a line keeps the state, turns it, or sets it whatever it was before
    steps = lines.withColumns({"turns": F.when((outside == 1) & (inside == 0), 1).otherwise(0),
                               "sets": F.when(outside == inside, outside)})
    order = Window.partitionBy("file", "split").orderBy("row")
    turned = F.sum("turns").over(order)
    known = steps.withColumn("turned", turned).withColumn(
        "base", F.last(F.pmod(F.col("sets") + F.col("turned"), F.lit(2)), ignorenulls=True).over(order))
    return known.withColumns({"turned_before": F.col("turned") - F.col("turns"),
                              "base_before": F.lag("base").over(order)})


def _scanned(lines: DataFrame) -> DataFrame:
    """Add ``starts``: whether a record starts at the line; and ``record``, its number in the file, from 0."""
    last = lines.groupBy("file", "split").agg(F.max_by(F.struct("base", "turned"), "row").alias("end"))
    order = Window.partitionBy("file").orderBy("split")  # one row per split
    split_sets = F.pmod(F.col("end.base") + F.col("end.turned"), F.lit(2))
    parts = (last.withColumn("total", F.sum(F.when(F.col("end.base").isNull(), F.col("end.turned")).otherwise(0)).over(order))
             .withColumn("set", F.last(F.when(F.col("end.base").isNotNull(), F.pmod(split_sets + F.col("total"), F.lit(2))),
                                       ignorenulls=True).over(order))
             .withColumn("after", F.pmod(F.coalesce("set", F.lit(0)) + F.col("total"), F.lit(2)))
             .select("file", "split", F.coalesce(F.lag("after").over(order), F.lit(0)).alias("state")))
    state = F.pmod(F.coalesce("base_before", "state") + F.col("turned_before"), F.lit(2))
    blank = F.col("line").isin("", "\r")
    marked = lines.join(parts, ["file", "split"]).select(
        "file", "split", "row", "line", ((state == 0) & ~blank).alias("starts"), ((state == 0) & blank).alias("blank"))
    within = Window.partitionBy("file", "split").orderBy("row")
    counts = marked.groupBy("file", "split").agg(F.count_if("starts").alias("records"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "split", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("offset"))
    return (marked.where("NOT blank").withColumn("own", F.count_if("starts").over(within))
            .join(offsets, ["file", "split"])
            .select("file", "split", "row", "line", (F.col("own") + F.col("offset") - 1).alias("record")))


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files under ``path`` but their headers: file, position (from 1), record_text, fields.

    ``record_text`` is as delivered, without the line end that closes it. ``fields`` are the
    values, with quotes resolved. Text is read as Windows-1252.
    """
    lines = _scanned(_lines(spark, path))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "row", "line"))), lambda x: x["line"]), "\n")
    records = lines.groupBy("file", "record").agg(F.regexp_replace(joined, r"\r\z", "").alias("record_text"))
    return records.where("record > 0").select(
        "file", F.col("record").alias("position"), "record_text", field_values("record_text").alias("fields"))


def number_records_of_files(records: DataFrame, name: str) -> DataFrame:
    """Number records 1, 2, ... by ``file`` and ``position``, which must tell them apart, without sorting all of them.

    Records are numbered inside blocks of a file; a table of one row per block gives each its offset.
    """
    block = ["file", "_block"]
    blocks = records.withColumn("_block", F.floor(F.col("position") / BLOCK_POSITIONS))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows"))
               .select(*block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*block).orderBy("position")
    return (blocks.withColumn("_row", F.row_number().over(within)).join(offsets, block)
            .withColumn(name, F.col("_row") + F.col("_offset")).drop("_block", "_row", "_offset"))


def field_values(record: str) -> Column:
    """The values of a record's fields."""
    quoted = rf'(?s)^({_QUOTED})"?'

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(F.regexp_extract(field, quoted, 1), 2, 1 << 30), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_replace(field, quoted, ""))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col(record)), F.lit(_FIELD), F.lit(1)), value)


def sort_out(records: DataFrame, columns: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Good records as columns of text, and malformed ones with their number of fields and a reason.

    ``columns`` maps the headers, in file order, to column names. A record is malformed unless it
    has a field for each. Values that a CSV reader takes as missing are null.
    """
    n = len(columns)
    fields = F.size("fields")
    good = records.where(fields == n).select("file", "position", *[
        null_missing(F.get("fields", F.lit(k)), READ_MISSING_TOKENS).alias(c) for k, c in enumerate(columns.values())])
    malformed = records.where(fields != n).select(
        "file", "position", fields.alias("fields"),
        F.when(fields < n, "too_few_fields").otherwise("too_many_fields").alias("reason"), "record_text")
    return good, malformed
