"""Scalar column functions for typing and cleaning the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact landed timestamp layout accepted for publication times.
UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Decimal integer text: optional sign, ASCII digits, nothing else (``$`` would allow a line break).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc(col) -> Column:
    """Timestamp from ``yyyy-MM-ddTHH:mm:ssZ`` text read as UTC; anything
    else (fractions, date only, words, impossible dates) gives null."""
    c = _c(col)
    return F.when(c.rlike(UTC_PATTERN), F.try_to_timestamp(c, F.lit(UTC_FORMAT)))


def is_integer_text(col) -> Column:
    """True when the text is a decimal integer that fits in 64 bits."""
    c = _c(col)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()


def parse_counter(col) -> Column:
    """Counter text to long; absent, malformed or out-of-range gives 0."""
    c = _c(col)
    return F.coalesce(F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long")), F.lit(0).cast("long"))


def trim_spaces(col) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_c(col))


def engagement_rate(likes, views, per: int = 1000, scale: int = 4) -> Column:
    """Likes per ``per`` views, views floored at 1, rounded half-up."""
    return F.round(_c(likes) / F.greatest(_c(views), F.lit(1)) * F.lit(per), scale)


def with_date_parts(df, col: str, prefix: str = "published"):
    """Add ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_date`` of a timestamp."""
    c = F.col(col)
    return df.withColumns({
        f"{prefix}_year": F.year(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_date": F.to_date(c),
    })


def year_month(year, month) -> Column:
    """``2024-03`` label; a null part is dropped with its hyphen, never null."""
    return F.concat_ws("-", _c(year).cast("string"), F.lpad(_c(month).cast("string"), 2, "0"))


def region_of_path(col) -> Column:
    """Region code of a landed file name ``trending_<date>_<region>_p<n>_<hex>.json``."""
    return F.regexp_extract(_c(col), r"trending_[^_/]*_([^/]*)_p[0-9]+_[^_/]*$", 1)


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds (exact to the microsecond)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)


def first_line(col) -> Column:
    """Text before the first line break, stripped of white space; '' for null."""
    head = F.regexp_extract(F.coalesce(_c(col), F.lit("")), r"^([^\r\n]*)", 1)
    return strip_white(head)


# Unicode white space (the White_Space property plus the ASCII separators
# U+001C..U+001F that Unicode-aware string stripping also removes).
WHITE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def strip_white(col) -> Column:
    """Remove leading and trailing Unicode white space of any kind."""
    return F.regexp_replace(_c(col), f"^{WHITE}+|{WHITE}+$", "")
