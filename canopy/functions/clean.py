"""Column expressions used to clean raw survey answers.

All of them are built-in Spark expressions, so they need no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed, optionally followed by a point and more
# digits; or a signed fraction with no integer digits ('.5').  `\z` anchors at
# the true end of input (Java's `$` also matches before a final line break).
_WITH_INT_PART = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
_ONLY_FRACTION = r"^[+-]?[.][0-9]+\z"
_SIGNED_DIGITS = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(timestamp: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_col(timestamp)) / 86_400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used.

    Written out, an expression in an expression grows with every level, until the code
    that Spark generates for a row is too long for the JVM to compile.
    """
    return F.get(F.transform(F.array(value), use), 0)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs, NBSP stay)."""
    return F.trim(_col(c))


def lenient_int(c: str | Column) -> Column:
    """Text to int the way the survey loader reads numbers.

    Surrounding spaces are ignored and a fractional part is dropped toward zero
    ('12.7' -> 12, '-12.7' -> -12, '.5' -> 0, '5.' -> 5).  Anything else, and any
    value outside the signed 32-bit range, becomes NULL ('?', '', '1e3',
    '3000000000').  ANSI mode stays on: `try_cast` never raises.
    """
    def number(t: Column) -> Column:
        int_part = F.regexp_extract(t, _WITH_INT_PART, 1)  # empty, and so NULL as an int, without a match
        return F.coalesce(int_part.try_cast("int"), F.when(t.rlike(_ONLY_FRACTION), F.lit(0)))

    return once(trim_spaces(c), number)


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a number `lenient_int` accepts (int range)."""
    return lenient_int(c).isNotNull()


def strict_int(c: str | Column) -> Column:
    """Exact text to int: an optional minus sign and digits in int range, else NULL."""
    x = _col(c)
    return F.when(x.rlike(_SIGNED_DIGITS), x.try_cast("int"))


def binary_label(c: str | Column, positive: str = ">50K") -> Column:
    """1 when the space-trimmed text equals `positive` exactly, else 0 (NULL too)."""
    return F.when(trim_spaces(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def unquote(c: str | Column) -> Column:
    """Trim spaces; a value wrapped in double quotes loses them."""
    def inner(t: Column) -> Column:
        quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
        return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)

    return once(trim_spaces(c), inner)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round as NumPy does: scale in double arithmetic, round half to even, unscale.

    `bround` rounds the decimal value, so it gives 1.02 for 1.015 where the
    double product 101.49999... rounds to 101.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def unit_hash(seed: str | int, *keys: str | Column) -> Column:
    """A 32-bit unsigned hash of (seed, keys), as a bigint in [0, 2^32).

    Built from md5 so another engine can reproduce it exactly; NULL keys get a
    marker because `concat_ws` skips NULLs.
    """
    parts = [F.lit(str(seed))] + [
        F.coalesce(_col(k).cast("string"), F.lit("\u0000NULL")) for k in keys
    ]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("bigint")


def unit_uniform(seed: str | int, *keys: str | Column) -> Column:
    """`unit_hash` scaled to a double in [0, 1)."""
    return unit_hash(seed, *keys) / F.lit(float(1 << 32))


def category_slug(field: str | Column, value: str | Column) -> Column:
    """Indicator column name `<field>_<value>`: '-' to '_', '?' to 'unknown', lower case."""
    v = F.replace(F.replace(_col(value), F.lit("-"), F.lit("_")), F.lit("?"), F.lit("unknown"))
    return F.lower(F.concat(_col(field), F.lit("_"), v))


def is_blank(c: str | Column) -> Column:
    """True for NULL and for the empty text."""
    return _col(c).isNull() | (_col(c) == F.lit(""))
