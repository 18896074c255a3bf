"""Repairing rejected stream records whose tick can still be read.

Two mistakes of publishers are put right: a payload that is a dictionary as
Python prints it instead of JSON, and a ``timestamp_utc`` with a space, a
fraction, an offset or no zone.  Rejects are few, so the first may take Python.
"""

from __future__ import annotations

import json
from ast import literal_eval

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickflow.functions.records import STRING, WS, field_is_string, field_text, valid_text
from tickflow.functions.times import any_utc_instant, utc_text
from tickflow.operators.ingest import DEAGGREGATION_FAILED, LANDING_PARTITIONS, routing_keys

TIME_MEMBER = rf'(?s)^(.*?[{{,]{WS}"timestamp_utc"{WS}:{WS}){STRING}'


def printed_dict_as_json(text: str | None) -> str | None:
    """The JSON object for one flat dictionary as Python prints it; anything else gives ``None``."""
    text = (text or "").strip(" \t\r\n")
    if not text.startswith("{"):
        return None
    try:
        found = literal_eval(text)
        flat = type(found) is dict and all(type(k) is str and type(v) in (str, int, float, bool, type(None)) for k, v in found.items())
        return json.dumps(found, allow_nan=False) if flat and repr(found) == text else None
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None


@F.pandas_udf(StringType())
def _json_objects(texts: pd.Series) -> pd.Series:
    return texts.map(printed_dict_as_json)


def with_exact_time(record: Column) -> Column:
    """The flat object ``record`` with its ``timestamp_utc`` written exactly, if that names an instant in another form."""
    time = F.when(field_is_string(record, "timestamp_utc"), utc_text(any_utc_instant(field_text(record, "timestamp_utc"))))
    exact = F.regexp_replace(record, F.lit(TIME_MEMBER), F.concat(F.lit('$1"'), time, F.lit('"')))
    return F.coalesce(exact, record)


def repaired(letters: DataFrame) -> DataFrame:
    """Dead letters with ``recovered``, and for those the landing keys and ``value``, their repaired object.

    The five are false and null for rejects that can't be routed after both repairs.
    """
    text = valid_text(F.col("data"))
    unsplit = F.col("error_type") == DEAGGREGATION_FAILED
    read = letters.withColumn("record", F.when(unsplit, _json_objects(F.when(unsplit, text))).otherwise(text))
    letter = F.struct(*letters.columns)
    routed = routing_keys(read.select(letter.alias("letter"), with_exact_time(F.col("record")).alias("record")))
    recovered = F.coalesce("ok", F.lit(False))
    keys = [F.when(recovered, F.col(c)).alias(c) for c in LANDING_PARTITIONS]
    value = F.when(recovered, F.regexp_replace("record", r"[\r\n]", "")).alias("value")
    return routed.select("letter", recovered.alias("recovered"), *keys, value)
