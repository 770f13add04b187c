"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset categories of the security type codes (lower-case codes as the
# custodian sends them; anything else, null included, is marketable).
CASHLIKE_TYPES = ("ca",)
TRUE_PE_TYPES = ("pe", "rp")
NON_MARKETABLE_TYPES = ("en", "hf", "hp", "lp", "oa", "pl", "pp", "zp")

# Labels the daily reconciliation uses, and those of the break summary.
RECON_LABELS = {"cash": "Cashlike", "pe": "True PE",
                "non_marketable": "Non Marketable", "other": "Marketable"}
SUMMARY_LABELS = {"cash": "Cashlike", "pe": "True PE",
                  "non_marketable": "Non-marketable", "other": "Marketable"}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Round a double the way binary-float libraries do.

    The value is scaled by ``10**places``, rounded half to even on the
    scaled binary value and scaled back, so 9.995 gives 9.99 (its binary
    value is just below the half) and 0.125 gives 0.12.
    """
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(a, b) -> Column:
    """``a / b``, null when ``b`` is zero or null."""
    return F.try_divide(col(a), col(b))


def classify_type(type_col, labels: dict = RECON_LABELS) -> Column:
    """Asset category of a security type code; exact, case-sensitive."""
    t = col(type_col)
    return (F.when(t.isin(*CASHLIKE_TYPES), labels["cash"])
            .when(t.isin(*TRUE_PE_TYPES), labels["pe"])
            .when(t.isin(*NON_MARKETABLE_TYPES), labels["non_marketable"])
            .otherwise(labels["other"]))


def drop_suffix(c, n: int = 2) -> Column:
    """Remove the last ``n`` characters; shorter strings give ''."""
    s = col(c)
    return F.left(s, F.greatest(F.length(s) - F.lit(n), F.lit(0)))


def contains_not(c, pattern: str) -> Column:
    """True unless the string contains ``pattern``; null strings pass."""
    return ~F.coalesce(col(c).contains(pattern), F.lit(False))


def endswith_not(c, suffix: str) -> Column:
    """True unless the string ends with ``suffix``; null strings pass."""
    return ~F.coalesce(col(c).endswith(suffix), F.lit(False))


def zero_or_null(c) -> Column:
    return F.coalesce(col(c), F.lit(0.0)) == F.lit(0.0)


def all_of(cols) -> Column:
    return reduce(and_, [col(c) for c in cols])


def any_of(cols) -> Column:
    return reduce(or_, [col(c) for c in cols])


def null_safe_join_cond(left, right, keys) -> Column:
    """Equality of key columns where null matches null."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def compact_date(c) -> Column:
    """Date as ``YYYYMMDD`` text, as dated folder names carry it."""
    return F.date_format(col(c), "yyyyMMdd")


def path_date(path_col, pattern: str = r"(\d{8})") -> Column:
    """The ``YYYYMMDD`` folder date inside a file path."""
    return F.to_date(F.regexp_extract(col(path_col), pattern, 1), "yyyyMMdd")


def period_label(slug, start, end) -> Column:
    """``slug|from_<start>_to_<end>`` for custom-period metrics."""
    return F.format_string("%s|from_%s_to_%s", col(slug), col(start), col(end))


def negate(c) -> Column:
    """``-x`` with negative zero folded to zero."""
    return -col(c) + F.lit(0.0)


def utc_midnight(date: str) -> F.Column:
    """The start of a date in UTC, whatever the session's time zone is."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * F.lit(86_400_000_000))


def as_date(value) -> dt.date | None:
    """A date given as such or as ISO text."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
