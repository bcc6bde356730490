"""Scalar column expressions shared by the operators.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex fragments: (?U) makes \s match Unicode white space (tabs,
# no-break spaces), which plain \s and trim() miss.
_BLANK = r"(?U)\A\s*(?:\[\]\s*)?\z"
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def collapse_ws(c: str | Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return strip_ws(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def clean_text(c: str | Column, tags: bool = False) -> Column:
    """Text with single spaces and plain ampersands; with ``tags``, HTML tags that end on their line are removed."""
    c = col_of(c)
    return collapse_ws(F.replace(F.regexp_replace(c, "<.*?>", "") if tags else c, F.lit("&amp;"), F.lit("&")))


def blank_to_null(c: str | Column) -> Column:
    """Empty, white-space-only and ``[]`` cells become NULL; others stay as they are."""
    c = col_of(c)
    return F.when(~c.rlike(_BLANK), c)


def whole_number(c: str | Column) -> Column:
    """Trimmed text read as a whole number: ``'123.0'`` is 123, ``'1.5'`` and ``'x'`` NULL.

    Casting through a decimal keeps ANSI mode from failing on ``'123.0'``.
    """
    d = strip_ws(col_of(c).cast("string")).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def encode_code(c: str | Column) -> Column:
    """Dotted specialization code as an integer that keeps ``1.11`` and ``1.110`` apart.

    The part after the first dot is left-padded with zeros to three digits
    (longer parts are kept whole) and appended to the part before it:
    ``1.25`` is 1025, ``1.110`` is 1110 and ``1`` is 1000.
    """
    c = col_of(c)
    head = F.substring_index(c, ".", 1)
    tail = F.when(F.instr(c, ".") > 0, F.substring(c, F.instr(c, ".") + 1, 1 << 30))
    padded = F.when(tail.isNull(), F.lit("000")).when(F.length(tail) >= 3, tail).otherwise(F.lpad(tail, 3, "0"))
    return F.when(c.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), F.concat(head, padded).try_cast("bigint"))


def category_number(c: str | Column) -> Column:
    """Number before the first dot of a dotted code (``12.92`` gives 12)."""
    c = col_of(c)
    return F.when(c.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), F.substring_index(c, ".", 1).try_cast("bigint"))


def category_label(number: str | Column, name: str | Column) -> Column:
    """``NN-name`` label: the number zero-padded to at least two digits (never cut)."""
    return F.format_string("%02d-%s", col_of(number).cast("int"), col_of(name))


def digits_to_long(c: str | Column) -> Column:
    """All decimal digits of a text joined into a whole number (``12 345 ₽`` is 12345)."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def decimal_comma(c: str | Column) -> Column:
    """Number written with a decimal comma (``1,5`` is 1.5); blank stays NULL."""
    return F.translate(strip_ws(col_of(c)), ",", ".").try_cast("double")


def url_path_digits(url: str | Column) -> Column:
    """Digits between the last ``/`` and the first ``?`` of a URL, else NULL."""
    seg = F.substring_index(F.substring_index(col_of(url), "?", 1), "/", -1)
    return F.when(seg.rlike(r"\A[0-9]+\z"), seg.try_cast("bigint"))


def url_slug(url: str | Column) -> Column:
    """Last path segment of a URL, query removed."""
    return F.substring_index(F.substring_index(col_of(url), "?", 1), "/", -1)


def url_digits_key(url: str | Column) -> Column:
    """All runs of digits before the query of a URL, joined by ``_`` (``/lesson/12/step/3?unit=4`` is ``12_3``)."""
    return F.array_join(F.regexp_extract_all(F.substring_index(col_of(url), "?", 1), F.lit("[0-9]+"), 0), "_")


def upper_first(c: str | Column) -> Column:
    """Upper-case only the first character (unlike ``initcap``)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def round_half_up_step(c: str | Column, step: float) -> Column:
    """``floor((x + step/2) / step) * step``: round to the nearest step, halves up."""
    return F.floor((col_of(c) + F.lit(step / 2.0)) / F.lit(float(step))) * F.lit(float(step))


def round1(c: str | Column) -> Column:
    """Round to one decimal, half to even (NumPy's rounding of a double)."""
    return F.bround(col_of(c), 1)


def is_truthy_flag(c: str | Column) -> Column:
    """Flag typed by hand: trimmed ``true`` or ``1`` in any case is true, anything else false."""
    return F.coalesce(F.lower(strip_ws(col_of(c))).isin("true", "1"), F.lit(False))


def default_if_null(c: str | Column, value) -> Column:
    """The column, or ``value`` where it is NULL."""
    return F.coalesce(col_of(c), F.lit(value))


WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def date_parts(c: str | Column) -> Column:
    """Day of month, weekday (Monday 0), weekday name, ``yyyy-MM-dd`` text and snapshot stamp of a time."""
    c = col_of(c)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.struct(
        F.dayofmonth(c).alias("day"),
        F.weekday(c).alias("weekday"),
        F.get(names, F.weekday(c)).alias("weekday_name"),
        F.date_format(c, "yyyy-MM-dd").alias("date_text"),
        F.date_format(c, "yyyy-MM-dd'T'HH_mm_ss").alias("stamp"),
    )
