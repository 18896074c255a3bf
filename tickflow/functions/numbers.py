"""Reading price text as numbers.

Prices arrive as text such as ``"28000.50"``, ``" 12.5 "``, ``"n/a"``,
``"1,234.50"`` or ``"NaN"``.  After trimming white space, only a decimal
number (optional sign, digits, optional fraction, optional exponent) or the
word ``NaN`` is read; everything else is null, never an error.  The guard
matters because Spark's own cast also accepts ``Infinity`` and a trailing
``f`` or ``d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def read_number(text: Column, type_name: str) -> Column:
    """Price text read as ``type_name`` (float, double or a decimal type).

    ``NaN`` gives NaN for float and double and null for decimals, which
    cannot hold it; a decimal that does not fit is null.
    """
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    nan = F.lit(float("nan")).cast(type_name) if type_name in ("float", "double") else F.lit(None).cast(type_name)
    return (
        F.when(trimmed == F.lit("NaN"), nan)
        .when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(type_name))
        .otherwise(F.lit(None).cast(type_name))
    )


def read_double(text: Column) -> Column:
    """Price text read as a 64-bit float (NaN for ``NaN``, null if unreadable)."""
    return read_number(text, "double")


def read_float(text: Column) -> Column:
    """Price text rounded to the nearest 32-bit float (NaN for ``NaN``, null if unreadable)."""
    return read_number(text, "float")
