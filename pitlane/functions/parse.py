"""Column expressions that turn raw source text into typed values.

All parsing is done with built-in Spark expressions (regular-expression
guards plus ``try_cast``), so it stays inside whole-stage code generation.

Rules shared by every typed table:

* text that is the two-character token ``\\N``, blank, or null is missing;
* integers parse from trimmed text of an optional sign and digits only;
* decimals parse from trimmed plain decimal text (``12.5``; ``12,5`` is not one);
* dates parse from ``YYYY-MM-DD`` only;
* anything else becomes null.  Strict columns raise instead of writing null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters backslash and N: the source's marker for "no value".
NULL_TOKEN = "\\N"

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_OF_DAY_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Lap or session time: minutes, colon, two-digit seconds, dot, three digits.
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the raw text is null, blank or the ``\\N`` token."""
    c = _col(c)
    t = F.trim(c)
    return c.isNull() | (t == F.lit("")) | (t == F.lit(NULL_TOKEN))


def is_present(c: str | Column) -> Column:
    return ~is_missing(c)


def text(c: str | Column) -> Column:
    """The raw text as given, or null when missing."""
    c = _col(c)
    return F.when(is_present(c), c)


def trimmed_text(c: str | Column) -> Column:
    """The trimmed raw text, or null when missing."""
    c = _col(c)
    return F.when(is_present(c), F.trim(c))


def to_int(c: str | Column, type_name: str = "int") -> Column:
    """Integer from an optional sign and digits; null otherwise (also on overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast(type_name))


def to_double(c: str | Column) -> Column:
    """Double from plain decimal text; null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_date(c: str | Column) -> Column:
    """Date from ``YYYY-MM-DD`` text; other layouts and impossible dates give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def strict_int(c: str | Column, what: str) -> Column:
    """Integer that must parse: an unparsable value fails the job with a message."""
    raw = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"unparsable {what}: "), F.coalesce(raw, F.lit("null"))))
    return F.coalesce(to_int(raw), failure.cast("int"))


def strict_int_failure(c: str | Column) -> Column:
    """True where a strict integer column would fail to parse."""
    return to_int(_col(c)).isNull()


def time_of_day(c: str | Column) -> Column:
    """The text when it reads ``HH:MM:SS``, else null."""
    c = _col(c)
    return F.when(c.rlike(TIME_OF_DAY_PATTERN), c)


def lap_time_ms(c: str | Column) -> Column:
    """Milliseconds of an ``m:ss.mmm`` time text; null for any other text."""
    t = F.trim(_col(c))
    ok = t.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(t, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, LAP_TIME_PATTERN, 2).try_cast("bigint")
    millis = F.regexp_extract(t, LAP_TIME_PATTERN, 3).try_cast("bigint")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Trimmed forename, one space, trimmed surname; null if either is missing."""
    fn, sn = _col(forename), _col(surname)
    return F.when(
        is_present(fn) & is_present(sn), F.concat(F.trim(fn), F.lit(" "), F.trim(sn))
    )


def present_flag(c: str | Column) -> Column:
    """Never-null boolean: the text is present (not null, blank or ``\\N``)."""
    return F.coalesce(is_present(c), F.lit(False))
