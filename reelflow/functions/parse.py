"""Typed reads of raw feed text, built only from JVM-side Spark expressions.

Every upstream field arrives as text.  These functions turn a text column into a typed
column and give null for anything that is not a clean value, so one bad cell never fails
a job (Spark's ANSI casts would raise instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number with an optional exponent: "237000000", "2.37E8", "-1.5", ".5".
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_TEXT = r"^[0-9]{4}\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def read_decimal(c) -> Column:
    """A double from decimal text; empty, 'n/a', 'NaN' and other text give null."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(T.DoubleType()))


def read_float(c) -> Column:
    """A 32-bit float read straight from decimal text (no double rounding)."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(T.FloatType()))


def read_int(c) -> Column:
    """A 32-bit integer from decimal text, dropping any fraction (162.7 gives 162).

    Values outside the 32-bit range after truncation give null.
    """
    d = read_decimal(c)
    return F.when((d > INT_MIN - 1.0) & (d < INT_MAX + 1.0), d.cast(T.IntegerType()))


def read_date(c) -> Column:
    """A date from 'yyyy-MM-dd' naming a real day, or a bare year as January 1."""
    t = _col(c)
    return F.when(t.rlike(ISO_DAY_TEXT), F.try_to_date(t, "yyyy-MM-dd")).when(
        t.rlike(YEAR_TEXT), F.make_date(t.cast(T.IntegerType()), F.lit(1), F.lit(1))
    )


def json_array(c, element: T.StructType) -> Column:
    """Parse a cell holding a JSON array of objects; null when it is not one.

    Single-quoted JSON reads the same.  Fields are matched by name, others are ignored;
    a field whose JSON value does not fit its type (an id quoted as text, a fraction, an
    integer beyond 32 bits) is null while the rest of the element is kept.  Cut-off or
    otherwise malformed cells, arrays with a null among the objects, text after the array,
    and bare objects give null.
    """
    # The cell is read as the first of two arrays.  Only if the second one, which marks the
    # end, comes right after it is the cell a single array from start to end.
    marked = T.StructType([*element.fields, T.StructField("_end", T.BooleanType())])
    text = F.concat(F.lit("["), _col(c), F.lit(',[{"_end": true}]]'))
    parsed = F.from_json(text, T.ArrayType(T.ArrayType(marked)), {"allowSingleQuotes": "true"})

    def whole(arrays: Column) -> Column:
        ended = F.get(F.get(arrays, F.lit(1)), F.lit(0))["_end"]
        return (F.size(arrays) == 2) & ended & ~F.exists(F.get(arrays, F.lit(0)), lambda x: x.isNull())

    # A filter over an array of one names the parsed cell, so that it is parsed once.
    elements = F.get(F.get(F.filter(F.array(parsed), whole), F.lit(0)), F.lit(0))
    return F.transform(elements, lambda x: F.struct(*[x[name].alias(name) for name in element.names]))


def json_elements(c, element: T.StructType) -> Column:
    """The elements of a JSON array cell; null when the cell is unreadable."""
    return json_array(c, element)


def json_readable(c, element: T.StructType) -> Column:
    """True when a non-null cell is a JSON array of objects ([] included)."""
    return json_array(c, element).isNotNull()
