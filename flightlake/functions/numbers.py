"""Number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Spark's own cast also accepts forms such
# as "12D", "3f", "NaN" and "Infinity", which must stay junk here.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _stripped(col: Column | str, stripped: bool) -> Column:
    if not stripped:
        return strip_text(col)
    return F.col(col) if isinstance(col, str) else col


def coerce_double(col: Column | str, stripped: bool = False) -> Column:
    """Trim, unless ``stripped``, and parse a plain decimal number as a double; junk becomes null."""
    t = _stripped(col, stripped)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def coerce_int(col: Column | str, default: int = 0, stripped: bool = False) -> Column:
    """Parse a plain decimal number and truncate it toward zero.

    Missing text, junk, and values outside the int range become ``default``.
    """
    return F.coalesce(coerce_double(col, stripped).try_cast("int"), F.lit(default))


def coerce_coordinate(col: Column | str, bound: float, stripped: bool = False) -> Column:
    """Decimal(10,6) coordinate, null unless a plain number with ``|x| <= bound``.

    The range test uses the unrounded value; the kept value is the text read
    straight into decimal(10,6), which rounds half up to 6 places.
    """
    t = _stripped(col, stripped)
    return F.when(F.abs(coerce_double(t, stripped=True)) <= F.lit(bound), t.try_cast("decimal(10,6)"))


def null_out_of_range(col: Column | str, bound: float) -> Column:
    """Keep a number when ``abs(x) <= bound``, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) <= F.lit(bound), c)


def rounded_ratio(num: Column, den: Column, scale: int = 1, places: int = 2) -> Column:
    """``scale * num / den`` rounded half away from zero, as a double.

    Exact for integral ``num`` and positive ``den``: the rounding is done in
    integer arithmetic on the size of ``num``,
    ``(2 * scale * 10^places * |num| + den) div (2 * den) / 10^places``,
    so 23 of 160 gives 14.38 although 14.375 is not a double. Null when
    ``den`` is 0 or null.
    """
    p = 10 ** places
    n = num.cast("long")
    d = F.nullif(den.cast("long"), F.lit(0))
    q = F.lit(2 * scale * p) * F.abs(n) + d
    size = F.call_function("div", q, F.lit(2) * d).cast("double") / F.lit(float(p))
    return F.when(n < 0, -size).otherwise(size)


def percent(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; null when ``den`` is 0."""
    return rounded_ratio(num, den, scale=100, places=places)


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a double half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col, places)
