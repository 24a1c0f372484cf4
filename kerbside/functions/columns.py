"""Scalar column functions used across the jobs.

Each takes and returns :class:`pyspark.sql.Column` and compiles to native Spark
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside import constants as C

_WHITESPACE = r"(?U)\s+"  # Unicode white space, such as non-breaking spaces, too


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Outer spaces removed, then upper-cased."""
    return F.upper(F.trim(col(c)))


def outer_trim(c: Column | str) -> Column:
    """Outer white space of any kind removed; case kept."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def strip_whitespace(c: Column | str) -> Column:
    """All white space removed; case kept."""
    return F.regexp_replace(col(c), _WHITESPACE, "")


def canonical_plate(c: Column | str) -> Column:
    """Plate with all white space removed and upper-cased, for cross-table matching."""
    return F.upper(strip_whitespace(c))


def is_valid_plate(c: Column | str) -> Column:
    """False for NULL, '', '#' and plates starting with '0' (gate placeholders)."""
    p = col(c)
    return F.coalesce(p.isNotNull() & ~p.isin("", "#") & ~p.startswith("0"), F.lit(False))


def date_from_key(c: Column | str) -> Column:
    """``YYYYMMDD`` integer key to a date; NULL when the key is NULL or no valid date."""
    return F.try_to_date(col(c).cast("string"), "yyyyMMdd")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def key_month(c: Column | str) -> Column:
    """First day of the month of a ``YYYYMMDD`` key."""
    return F.trunc(date_from_key(c), "month")


def date_key(d) -> int:
    """``YYYYMMDD`` integer of a Python date, for filters on raw keys that reach the scan."""
    return d.year * 10000 + d.month * 100 + d.day


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:00 is 1).

    Built from the calendar parts of zone-less timestamps, so the session time
    zone cannot change it.
    """
    s, e = col(start), col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return days * 1440 + (F.hour(e) * 60 + F.minute(e)) - (F.hour(s) * 60 + F.minute(s))


def digits_to_long(c: Column | str) -> Column:
    """Every non-digit removed, sign and decimal point included; NULL when no digit is left."""
    return F.regexp_replace(col(c), r"\D", "").try_cast("long")


def coerce_year(c: Column | str) -> Column:
    """Nullable integer year; non-numeric text becomes NULL."""
    return col(c).try_cast("double").try_cast("long")


def value_band(c: Column | str) -> Column:
    """Vehicle value band label of a market value."""
    v = col(c)
    expr = None
    for edge, label in C.VALUE_BANDS:
        expr = F.when(v < edge, F.lit(label)) if expr is None else expr.when(v < edge, F.lit(label))
    return expr.otherwise(F.lit(C.TOP_VALUE_BAND))


def path_segment(c: Column | str) -> Column:
    """Percent-encoding of a text as one URL path segment (RFC 3986 unreserved kept)."""
    encoded = F.url_encode(col(c))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def file_name(c: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col(c), r"([^/]*)$", 1)


def file_stem(c: Column | str) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(file_name(c), r"\.[^.]*$", "")


def with_extension(c: Column | str, ext: str) -> Column:
    """Path with its last extension replaced (or added) by ``ext``."""
    p = col(c)
    folder = F.regexp_replace(p, r"[^/]*$", "")
    return F.concat(folder, file_stem(p), F.lit(ext))


def clean_ocr_text(candidates: Column | str) -> Column:
    """First recognizer guess, upper-cased, spaces removed; '' when there is none."""
    first = F.coalesce(F.get(col(candidates), 0), F.lit(""))
    return F.replace(F.upper(first), F.lit(" "), F.lit(""))
