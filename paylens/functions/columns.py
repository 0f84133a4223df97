"""Scalar column expressions.

Text from the logs is dirty: names carry stray spaces or tabs, times sometimes end in
``.0``, numbers are sometimes blank.  These helpers give every job the same reading of
such values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as blank: everything at or below U+0020 (space and control codes).
_EDGE_BLANKS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_ALL_BLANK = r"\A[\x00-\x20]*\z"
_DATE10 = r"^\d{4}-\d{2}-\d{2}$"
_TS19 = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def blank_to_null(c: Column | str) -> Column:
    """Trim as ``trim_ctl``; an empty result becomes null."""
    t = trim_ctl(c)
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True for null or text made only of characters at or below U+0020."""
    x = _col(c)
    return x.isNull() | x.rlike(_ALL_BLANK)


def date_prefix(c: Column | str) -> Column:
    """The date held in the first ten characters of a time text, read as yyyy-MM-dd.

    Null when the text is null or the prefix is not a valid date; anything after the
    date (time of day, a trailing ``.0``) is ignored.  The pattern check keeps the
    format strict; the cast then rejects impossible dates (it is cheaper than a
    formatter-based parse)."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE10), head.try_cast("date"))


def parse_ts19(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the first nineteen characters, as TIMESTAMP_NTZ.

    The pattern check keeps the format strict; the cast to TIMESTAMP_NTZ never involves
    the session time zone and gives null for an impossible date or time."""
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(_TS19), head.try_cast("timestamp_ntz"))


def parse_date_text(text: str) -> _dt.date:
    """A date parameter given as yyyy-MM-dd, yyyy.MM.dd or yyyyMMdd."""
    digits = text.strip().replace("-", "").replace(".", "")
    return _dt.datetime.strptime(digits, "%Y%m%d").date()


def row_key(user_id: Column | str, day: Column) -> Column:
    """Sortable history key: user id zero-padded to at least eight digits, then yyyyMMdd."""
    return F.concat(F.format_string("%08d", _col(user_id)), F.date_format(day, "yyyyMMdd"))


def cents_half_up(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as decimal(20,2), rounded half up, computed exactly in integers.

    Both inputs are non-negative integers; a zero or null denominator gives null."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    cents = F.call_function("div", n * 200 + d, F.nullif(d * 2, F.lit(0).cast("long")))
    return F.when(d > 0, (cents.cast("decimal(38,0)") / 100).cast("decimal(20,2)"))


def first_upper(c: Column | str) -> Column:
    """Upper-case the first character only; the rest is kept as it is."""
    x = _col(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 2147483647))


def cut_text(c: Column | str, n: int) -> Column:
    """The first ``n`` characters followed by ``...`` when the text is longer than ``n``."""
    x = _col(c)
    return F.when(F.length(x) > n, F.concat(F.substring(x, 1, n), F.lit("..."))).otherwise(x)


def clean_title(c: Column | str) -> Column:
    """Strip a site suffix: cut before the first ``-`` at position 5 or later, then
    likewise before the first ``_``.  Positions count code points from 0; null gives ''."""
    x = F.coalesce(_col(c), F.lit(""))
    x = F.regexp_replace(x, r"(?s)^(.{5}[^-]*)-.*$", "$1")
    return F.regexp_replace(x, r"(?s)^(.{5}[^_]*)_.*$", "$1")


def utc_epoch_second(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, floored; independent of the session time zone."""
    return F.floor(F.unix_micros(_col(ts)) / 1_000_000).cast("long")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))
