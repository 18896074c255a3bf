"""Column expressions shared by every pipeline.

All of them are built from ``pyspark.sql.functions`` so that they run inside
whole-stage code generation; none of them calls back into Python.
"""

from tickflow.functions.records import field_is_string, field_text, split_objects, valid_text
from tickflow.functions.times import (
    exact_utc_instant,
    is_exact_utc_text,
    text_date,
    utc_date,
    utc_parts,
    utc_text,
)
from tickflow.functions.numbers import read_double, read_float
from tickflow.functions.keys import url_decode_or_keep

__all__ = [
    "exact_utc_instant",
    "field_is_string",
    "field_text",
    "is_exact_utc_text",
    "read_double",
    "read_float",
    "split_objects",
    "text_date",
    "url_decode_or_keep",
    "utc_date",
    "utc_parts",
    "utc_text",
    "valid_text",
]
