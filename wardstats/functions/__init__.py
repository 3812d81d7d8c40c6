"""Column-level functions: each takes and returns a ``Column``.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from wardstats.functions.text import (
    decimal_text,
    extract_point,
    flag_color,
    flag_label,
    format_date,
    format_percent,
    is_decimal_text,
    is_facility_id,
    is_flag_text,
    is_integer_text,
    normalize_missing,
    parse_iso_date,
    parse_week,
    percent_change,
    point_matches,
    point_text,
    ratio,
    to_flag,
    to_score,
)

__all__ = [
    "decimal_text",
    "extract_point",
    "flag_color",
    "flag_label",
    "format_date",
    "format_percent",
    "is_decimal_text",
    "is_facility_id",
    "is_flag_text",
    "is_integer_text",
    "normalize_missing",
    "parse_iso_date",
    "parse_week",
    "percent_change",
    "point_matches",
    "point_text",
    "ratio",
    "to_flag",
    "to_score",
]
