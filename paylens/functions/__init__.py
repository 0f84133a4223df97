"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from paylens.functions.columns import (
    blank_to_null,
    cents_half_up,
    clean_title,
    cut_text,
    date_prefix,
    first_upper,
    is_blank,
    parse_date_text,
    parse_ts19,
    row_key,
    trim_ctl,
    utc_day,
    utc_epoch_second,
)

__all__ = [
    "blank_to_null",
    "cents_half_up",
    "clean_title",
    "cut_text",
    "date_prefix",
    "first_upper",
    "is_blank",
    "parse_date_text",
    "parse_ts19",
    "row_key",
    "trim_ctl",
    "utc_day",
    "utc_epoch_second",
]
