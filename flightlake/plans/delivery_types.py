"""Column types inferred per delivered file, beside those of all files together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.numbers import coerce_double
from flightlake.functions.text import strip_text

TRUTH_WORDS = ("True", "TRUE", "true", "False", "FALSE", "false")


def type_tests(value: Column) -> dict[str, Column]:
    """The types a text can have besides text, narrowest first, each with its test."""
    number = strip_text(value)
    return {
        "bigint": number.rlike("^[+-]?[0-9]+$") & number.try_cast("bigint").isNotNull(),
        "double": coerce_double(value).isNotNull(),
        "boolean": value.isin(*TRUTH_WORDS),
    }


def _narrowest(counts: Column) -> Column:
    """The first type that fits as many values as there are; null without values."""
    chosen = F.when(counts["non_missing"] == 0, F.lit(None).cast("string"))
    for name in type_tests(F.lit("")):
        chosen = chosen.when(counts[name] == counts["non_missing"], name)
    return chosen.otherwise("string")


def delivery_types(records: DataFrame, files: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row per file and column: values present, their narrowest type, and that over all files.

    ``records`` holds text columns with null for missing values, and the ``key`` of their file;
    ``files`` has a row per file, those without records included. Each file is reduced to
    a few counts per column, which add up to those of all files. These counts are stored, so
    records are read once, and their order does not matter.
    """
    values = records.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))).where("value IS NOT NULL")
    tests = type_tests(F.col("value"))
    names = ["non_missing", *tests]
    per_file = values.groupBy(key, "column_name").agg(
        F.count("value").alias("non_missing"), *[F.count_if(test).alias(name) for name, test in tests.items()]).checkpoint()
    overall = per_file.groupBy("column_name").agg(F.struct(*[F.sum(n).alias(n) for n in names]).alias("all_counts"))
    own = F.struct(*[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    return (files.withColumn("column_name", F.explode(F.array(*map(F.lit, columns))))
            .join(per_file, [key, "column_name"], "left").join(overall, "column_name", "left")
            .withColumn("own_counts", own)
            .select(*files.columns, "column_name", F.col("own_counts.non_missing").alias("non_missing"),
                    _narrowest(F.col("own_counts")).alias("data_type"),
                    F.when(F.col("all_counts").isNotNull(), _narrowest(F.col("all_counts"))).alias("overall_type")))
