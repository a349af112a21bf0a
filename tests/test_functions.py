"""Column rules on hand-written values with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flightlake.functions import (
    coerce_coordinate, coerce_int, day_no, normalize_unknown, parse_date, parse_flag, percent,
    strip_qualifier, strip_text, truncate_text,
)
from flightlake.functions.numbers import rounded_ratio
from flightlake.plans.cleaning import clean_column


def _apply(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_date_tries_each_layout(spark):
    got = _apply(spark, ["1999-10-24", "03-02-2001", "3/2/2001", "31-02-2001", "soon", None], parse_date)
    assert got == [dt.date(1999, 10, 24), dt.date(2001, 2, 3), dt.date(2001, 2, 3), None, None, None]


def test_coerce_int_truncates_plain_numbers_and_zeroes_junk(spark):
    got = _apply(spark, [" 3 ", "2.0", "2.7", "-2.7", "1e2", "12D", "UNK", None, "1e20"], coerce_int)
    assert got == [3, 2, 2, -2, 100, 0, 0, 0, 0]


def test_coordinates_keep_values_within_range(spark):
    got = _apply(spark, ["90", "-90.0", "90.000001", "0", "341525N", "nan", None, " 12.5 "],
                 lambda c: coerce_coordinate(c, 90.0))
    assert got == [Decimal("90.000000"), Decimal("-90.000000"), None, Decimal("0.000000"),
                   None, None, None, Decimal("12.500000")]


def test_severity_loses_qualifier_then_unknowns_normalise(spark):
    got = _apply(spark, ["Fatal(2)", "Fatal (12)", "Non-Fatal", "(3)", None],
                 lambda c: normalize_unknown(strip_qualifier(c)))
    assert got == ["Fatal", "Fatal", "Non-Fatal", "UNKNOWN", "UNKNOWN"]


def test_flag_is_untrimmed_truthy_text(spark):
    got = _apply(spark, ["Yes", "Y", "TRUE", "1", " yes", "No", None], parse_flag)
    assert got == [True, True, True, True, False, False, False]


def test_unknown_tokens_any_case_after_trim(spark):
    got = _apply(spark, [" Unk. ", "Unknown", "[NULL]", "  ", None, "NONE", " Acme "], normalize_unknown)
    assert got == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "NONE", "Acme"]


def test_strip_removes_unicode_white_space(spark):
    got = _apply(spark, [" São Vireo\t", "　x ", "a b"], strip_text)
    assert got == ["São Vireo", "x", "a b"]


def test_cut_after_trim_can_end_in_space(spark):
    value = "a" * 49 + " tail"
    got = _apply(spark, [value], lambda c: truncate_text(normalize_unknown(c), 50))
    assert got == ["a" * 49 + " "]


def test_weekday_number_sunday_is_one(spark):
    got = _apply(spark, [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 7)], day_no, "date")
    assert got == [1, 2, 7]


def test_percent_is_exact_and_null_on_zero(spark):
    df = spark.createDataFrame([(0, 23, 160), (1, 1, 32), (2, 1, 3), (3, 0, 4), (4, 0, 0)],
                               "i int, n long, d long")
    got = [r[0] for r in df.orderBy("i").select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [14.38, 3.13, 33.33, 0.0, None]


def test_airport_code_is_kept_as_delivered(spark):
    got = _apply(spark, [" unk", "NONE", None], lambda c: clean_column("airport_code", c))
    assert got == [" unk", "NONE", None]


def test_date_layouts_accept_what_the_parser_accepts(spark):
    values = ["2001-1-003", "001-02-2001", "1-2-02001", "2001-012-03", "0001-01-01", "2000-02-29",
              "2001-02-29", "+2001-01-01", "2001-01-01 "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    unguarded = F.coalesce(*[F.try_to_date("v", f) for f in ("yyyy-M-d", "d-M-yyyy", "d/M/yyyy")])
    rows = df.orderBy("i").select(parse_date(F.col("v")), unguarded).collect()
    assert [r[0] for r in rows] == [r[1] for r in rows]


def test_negative_ratios_round_like_positive_ones(spark):
    df = spark.createDataFrame([(-1, 3), (1, 3), (-23, 160), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [-0.33, 0.33, -0.14, 0.0]
