"""Column-level helpers: all built from ``pyspark.sql.functions`` so they stay
inside whole-stage code generation."""

from etlforge.functions.bands import band_age_three, band_age_two
from etlforge.functions.dates import date_from_path, mdy_date
from etlforge.functions.text import (
    glob_to_regex,
    is_decimal_text,
    is_integer_text,
    plain_number_text,
    whole_number,
)

__all__ = [
    "band_age_three", "band_age_two", "date_from_path", "glob_to_regex",
    "is_decimal_text", "is_integer_text", "mdy_date", "plain_number_text",
    "whole_number",
]
