"""Date parsing and calendar labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event and publication date layouts, tried in this order per value.
DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy", "d/M/yyyy")
# The shape of text each layout can accept, tested before the parser runs. The
# parser takes day and month fields of any width ("2001-1-003") and years of
# exactly four digits, so the shapes do too: they only skip text that cannot parse.
DATE_SHAPES = {
    "yyyy-M-d": r"^\d{4}-\d+-\d+$",
    "d-M-yyyy": r"^\d+-\d+-\d{4}$",
    "d/M/yyyy": r"^\d+/\d+/\d{4}$",
}
# Dates that a plain cast reads as the first layout would, several times as fast.
ISO_DATE = r"^[1-9]\d{3}-\d\d-\d\d$"


def parse_date(col: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Text to date, trying each layout per value; unparseable becomes null.

    A layout is only tried on text of its shape: a failed parse is costly
    (the parser signals it with an exception), and most values fit exactly
    one layout.
    """
    c = F.col(col) if isinstance(col, str) else col
    tries = [F.when(c.rlike(ISO_DATE), c.try_cast("date"))] if "yyyy-M-d" in formats[:1] else []
    for f in formats:
        parsed = F.try_to_date(c, f)
        tries.append(F.when(c.rlike(DATE_SHAPES[f]), parsed) if f in DATE_SHAPES else parsed)
    return F.coalesce(*tries)


def decade(col: Column | str) -> Column:
    """Year rounded down to a multiple of ten."""
    return (F.floor(F.year(col) / 10) * 10).cast("int")


def month_no(col: Column | str) -> Column:
    """Two-digit month text, ``01`` to ``12``."""
    return F.date_format(col, "MM")


def month_name(col: Column | str) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(col, "MMMM")


def day_name(col: Column | str) -> Column:
    """Full English weekday name (``Sunday``)."""
    return F.date_format(col, "EEEE")


def day_no(col: Column | str) -> Column:
    """Weekday number, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(col)


def day_type(col: Column | str, weekend: str = "Fim de Semana",
             weekday: str = "Dia de Semana") -> Column:
    """Weekend label for Sunday and Saturday, weekday label otherwise."""
    return F.when(F.dayofweek(col).isin(1, 7), F.lit(weekend)).otherwise(F.lit(weekday))
