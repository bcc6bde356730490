"""Decode Python-literal text (``repr`` of dicts and lists) into Spark types.

Crawl output stores nested API records as Python ``repr`` text:
``{'from': 100000, 'to': None, 'gross': False}``.  JSON readers reject
``None``/``True``/``False`` and ``\\x`` escapes, and a blind text replace would
corrupt values such as ``'None of True'``.  The decoder therefore splits the
cell into quoted and unquoted pieces with one regex, rewrites keywords only in
unquoted pieces and ``\\xNN`` escapes only in quoted ones, and hands the result
to ``from_json``.  Everything is a native expression evaluated once per row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from marketlens.functions.columns import col_of, strip_ws

# A single-quoted string, a double-quoted string, or a run of unquoted text.
_PIECES = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++"""

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}
_CORRUPT = "_undecodable"


# Inside a quoted piece: a long escape, a hex escape, any other escape, or plain text.
_ESCAPES = r"\\U[0-9a-fA-F]{8}|\\x[0-9a-fA-F]{2}|\\[\s\S]|[^\\]+"


def _json_escape(token: Column) -> Column:
    """One token of a quoted piece in JSON form: ``\\xNN`` is ``\\u00NN``, ``\\UXXXXXXXX`` a surrogate pair."""
    code = F.conv(F.substring(token, 3, 8), 16, 10).cast("bigint") - 0x10000
    high = F.lit(0xD800) + F.shiftright(code, 10)
    low = F.lit(0xDC00) + code.bitwiseAND(F.lit(0x3FF))
    return (
        F.when(token.startswith("\\U") & (F.length(token) == 10),
               F.format_string("\\u%04X\\u%04X", high.cast("int"), low.cast("int")))
        .when(token.startswith("\\x") & (F.length(token) == 4), F.concat(F.lit("\\u00"), F.substring(token, 3, 2)))
        .otherwise(token)
    )


def _quoted_to_json(p: Column) -> Column:
    tokens = F.regexp_extract_all(p, F.lit(_ESCAPES), 0)
    return F.when(F.instr(p, "\\") > 0, F.array_join(F.transform(tokens, _json_escape), "")).otherwise(p)


def literal_to_json(c: str | Column) -> Column:
    """Rewrite Python-literal text into text that Spark's JSON reader accepts.

    Most cells have no escapes and no double quotes.  Without keywords these are
    accepted as they are; else every other piece between single quotes is outside them.
    """
    c = col_of(c)
    has = lambda *words: reduce(or_, [c.contains(w) for w in words])
    outside = lambda p: F.replace(F.replace(F.replace(p, F.lit("None"), F.lit("null")), F.lit("True"), F.lit("true")), F.lit("False"), F.lit("false"))
    between = F.transform(F.split(c, "'", -1), lambda p, i: F.when(i % 2 == 0, outside(p)).otherwise(p))
    return (
        F.when(has("\\", '"', "NaN", "INF", "Infinity"), _rewritten(c))
        .when(has("None", "True", "False"), F.array_join(between, "'"))
        .otherwise(c)
    )


def _rewritten(c: Column) -> Column:
    pieces = F.regexp_extract_all(c, F.lit(_PIECES), 0)
    fixed = F.transform(
        pieces,
        lambda p: F.when(p.startswith("'") | p.startswith('"'), _quoted_to_json(p))
        .otherwise(F.regexp_replace(F.lower(p), r"\bnone\b", "null")),
    )
    return F.array_join(fixed, "")


def _wrapped(c: Column, opening: str, closing: str) -> Column:
    t = strip_ws(c)
    return t.startswith(opening) & t.endswith(closing)


def decode_literal(c: str | Column, dtype: DataType) -> Column:
    """Decode one Python-literal cell into ``dtype`` (a struct or an array).

    Text that is not wrapped in the matching ``{}``/``[]`` or does not parse
    gives NULL; one bad cell never affects another.
    """
    c = col_of(c)
    text = literal_to_json(c)
    if isinstance(dtype, StructType):
        probe = StructType(list(dtype.fields) + [StructField(_CORRUPT, StringType())])
        parsed = F.from_json(text, probe, {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})

        def sound(record: Column) -> Column:
            value = F.struct(*[record.getField(f.name).alias(f.name) for f in dtype.fields])
            return F.when(record.getField(_CORRUPT).isNull(), value)

        # The parsed record is an element of an array, so that all fields are picked from one parse.
        return F.when(_wrapped(c, "{", "}"), F.get(F.transform(F.array(parsed), sound), F.lit(0)))
    if isinstance(dtype, ArrayType):
        return F.when(_wrapped(c, "[", "]"), F.from_json(text, dtype, _JSON_OPTIONS))
    raise TypeError(f"decode_literal supports struct and array types, not {dtype}")
