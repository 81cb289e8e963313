"""Column expressions: field splitting, strict parsing, bins, keys, formatting, randomness."""

from citysift.functions.numeric import (
    INT_PATTERN,
    ZERO_BIN,
    bin_lower_bound,
    check_steps,
    log_bin,
    parse_int32,
    ratio,
)
from citysift.functions.random import uniform
from citysift.functions.text import (
    CITY_FIELDS,
    CITY_HEADER,
    REGION_FIELDS,
    composite_key,
    field,
    format_point,
    lower_key,
    plain_decimal,
    split_fields,
    without_final_cr,
)

__all__ = [
    "CITY_FIELDS",
    "CITY_HEADER",
    "INT_PATTERN",
    "REGION_FIELDS",
    "ZERO_BIN",
    "bin_lower_bound",
    "check_steps",
    "composite_key",
    "field",
    "format_point",
    "log_bin",
    "lower_key",
    "parse_int32",
    "plain_decimal",
    "ratio",
    "split_fields",
    "uniform",
    "without_final_cr",
]
