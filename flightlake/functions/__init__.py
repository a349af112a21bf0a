"""Column-level rules: every function maps Columns to a Column."""

from flightlake.functions.dates import (
    DATE_FORMATS, day_name, day_no, day_type, decade, month_name, month_no, parse_date,
)
from flightlake.functions.labels import band, map_labels, restrict_domain
from flightlake.functions.numbers import (
    NUMBER_PATTERN, coerce_coordinate, coerce_double, coerce_int, null_out_of_range,
    percent, round_half_up, rounded_ratio,
)
from flightlake.functions.text import (
    PROFILE_MISSING_TOKENS, READ_MISSING_TOKENS, UNKNOWN, UNKNOWN_TOKENS, concat_label,
    is_missing, normalize_unknown, null_missing, parse_flag, strip_qualifier, strip_text,
    truncate_text,
)

__all__ = [
    "DATE_FORMATS", "NUMBER_PATTERN", "PROFILE_MISSING_TOKENS", "READ_MISSING_TOKENS",
    "UNKNOWN", "UNKNOWN_TOKENS", "band", "coerce_coordinate", "coerce_double", "coerce_int",
    "concat_label", "day_name", "day_no", "day_type", "decade", "is_missing", "map_labels",
    "month_name", "month_no", "normalize_unknown", "null_missing", "null_out_of_range",
    "parse_date", "parse_flag", "percent", "restrict_domain", "round_half_up", "rounded_ratio",
    "strip_qualifier", "strip_text", "truncate_text",
]
