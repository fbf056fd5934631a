"""Column expressions shared by the staging, model and report layers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Casts are strict whatever the session's ANSI setting: text
that is not a valid value fails the job with a message naming the column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text: optional sign and digits, with spaces around allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Calendar date text.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Kick-off text: hours and minutes, optionally seconds.
TIME_TEXT = r"^\s*([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\s*$"


def _fail(what: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"invalid {what}: '"), value, F.lit("'")))


def strict_integer(c: Column, type_: str = "bigint", name: str = "value") -> Column:
    """Integer of ``c``; NULL stays NULL, any other non-integer text raises.

    The empty string is not an integer: blanks must be nulled before casting.
    """
    parsed = c.try_cast(type_)
    # Most text is the integer as Spark writes it and needs no regular expression.
    plain = parsed.cast("string") == c
    return (
        F.when(c.isNull(), F.lit(None).cast(type_))
        .when(plain | (c.rlike(INTEGER_TEXT) & parsed.isNotNull()), parsed)
        .otherwise(_fail(f"{type_} in {name}", c).cast(type_))
    )


def is_integer_text(c: Column, type_: str = "bigint") -> Column:
    """True when ``c`` is NULL or casts strictly to the integer type ``type_``."""
    return c.isNull() | (c.rlike(INTEGER_TEXT) & c.try_cast(type_).isNotNull())


def _date_or_null(c: Column) -> Column:
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_date_text(c: Column) -> Column:
    return c.isNull() | _date_or_null(c).isNotNull()


def strict_date(c: Column, name: str = "value") -> Column:
    """``yyyy-MM-dd`` text to a date; NULL stays NULL, invalid text raises."""
    d = _date_or_null(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(d.isNotNull(), d).otherwise(
        _fail(f"date in {name}", c).cast("date")
    )


def _time_parts(c: Column) -> tuple[Column, Column, Column]:
    h = F.regexp_extract(c, TIME_TEXT, 1)
    m = F.regexp_extract(c, TIME_TEXT, 2)
    s = F.regexp_extract(c, TIME_TEXT, 3)
    return h, m, s


def _time_valid(c: Column) -> Column:
    h, m, s = _time_parts(c)
    return (
        c.rlike(TIME_TEXT)
        & (h.cast("int") < 24)
        & (m.cast("int") < 60)
        & ((s == "") | (s.cast("int") < 60))
    )


def is_time_text(c: Column) -> Column:
    return c.isNull() | _time_valid(c)


def kickoff_time(c: Column, name: str = "match_time") -> Column:
    """Kick-off text (``HH:mm`` or ``HH:mm:ss``) as ``HH:mm:ss``; invalid text raises."""
    h, m, s = _time_parts(c)
    text = F.concat_ws(
        ":", F.lpad(h, 2, "0"), m, F.when(s == "", F.lit("00")).otherwise(s)
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(_time_valid(c), text).otherwise(
        _fail(f"time in {name}", c).cast("string")
    )


def blank_to_null(c: Column) -> Column:
    """Exactly ``''`` becomes NULL; whitespace is kept."""
    return F.nullif(c, F.lit(""))


def blank_to_null_deep(c: Column, dtype: T.DataType) -> Column:
    """Apply :func:`blank_to_null` to every text leaf of a nested value."""
    if isinstance(dtype, T.StringType):
        return blank_to_null(c)
    if isinstance(dtype, T.StructType):
        fields = [blank_to_null_deep(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: blank_to_null_deep(x, dtype.elementType))
    return c


def sort_key(c: Column, descending: bool = False, nulls_first: bool | None = None,
             collation: str | None = None) -> Column:
    """Sort expression with an explicit NULL order.

    By default NULLs sort last ascending and first descending. ``collation``
    names a Spark collation such as ``UNICODE`` for text keys.
    """
    if collation:
        c = F.collate(c, collation)
    if nulls_first is None:
        nulls_first = descending
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
