"""Column rules against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlake.functions.text import READ_MISSING_TOKENS, UNKNOWN_TOKENS
from flightlake.plans.cleaning import clean_column

PLAIN_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")

# Pieces that dirty delivered fields are made of: padding of several kinds,
# digits, signs, exponents, qualifiers, case variants and missing tokens.
PIECES = st.sampled_from([
    " ", "\t", "\xa0", "　", "0", "1", "2", "7", "9", ".", "-", "+", "e", "E", "D", "(", ")",
    "3)", "Fatal", "fatal", "Unk", "unk.", "N/A", "nan", "[null]", "yes", "Y", "TRUE", "São", "x",
    "Aerovane", "90", "180", "12.5", "1e2", "341525N",
])
FIELDS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def _missing(v):
    return v is None or v in READ_MISSING_TOKENS


def py_text(v, width, qualifier=False):
    v = None if _missing(v) else v.strip()
    if v is not None and qualifier:
        v = v.split("(", 1)[0].strip()
    if v is None or v.lower() in UNKNOWN_TOKENS:
        v = "UNKNOWN"
    return v[:width]


def py_number(v):
    if _missing(v):
        return None
    t = v.strip()
    return float(t) if PLAIN_NUMBER.fullmatch(t) else None


def py_count(v):
    x = py_number(v)
    if x is None or math.isinf(x) or not -2**31 <= math.trunc(x) < 2**31:
        return 0
    return math.trunc(x)


def py_coordinate(v, bound):
    x = py_number(v)
    if x is None or abs(x) > bound:
        return None
    return Decimal(v.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def py_flag(v):
    return (not _missing(v)) and v.lower() in ("yes", "y", "true", "1")


def _spark_clean(spark, values, name):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(clean_column(name, F.col("v"))).collect()]


def _as_raw(values):
    # the cleaning job nulls read-time missing tokens before any rule
    return [None if _missing(v) else v for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FIELDS, min_size=150, max_size=150))
def test_text_rules(spark, values):
    raw = _as_raw(values)
    assert _spark_clean(spark, raw, "make") == [py_text(v, 100) for v in values]
    assert _spark_clean(spark, raw, "injury_severity") == [py_text(v, 50, qualifier=True) for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FIELDS, min_size=150, max_size=150))
def test_number_rules(spark, values):
    raw = _as_raw(values)
    assert _spark_clean(spark, raw, "total_fatal_injuries") == [py_count(v) for v in values]
    assert _spark_clean(spark, raw, "latitude") == [py_coordinate(v, 90) for v in values]
    assert _spark_clean(spark, raw, "amateur_built") == [py_flag(v) for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", "HOT", "HOT", "HOT"]), st.integers(0, 10**6)),
                min_size=1, max_size=300, unique_by=lambda t: t[1]))
def test_keep_first_against_brute_force(spark, records):
    from flightlake.operators.relational import keep_first

    # every record also delivered twice (exact copies share their position)
    rows = [(pos, key, f"v{pos}") for key, pos in records] * 2
    df = spark.createDataFrame(rows, "record_no long, id string, v string").repartition(5)
    got = {r.id: (r.record_no, r.v) for r in keep_first(df, ["id"], "record_no").collect()}
    expected = {}
    for key, pos in sorted(records, key=lambda t: t[1]):
        expected.setdefault(key, (pos, f"v{pos}"))
    assert got == expected
