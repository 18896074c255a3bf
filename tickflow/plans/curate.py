"""Curation: landing objects to the partitioned curated table.

Only objects in the allowed coins' folders are read; ``errors/`` and other
prefixes never are.  Bodies split into flat JSON objects; ticks without a
string ``base`` or an exact UTC time are left out; everything else becomes a
typed curated row, repeats included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.keys import CURATED_DATA_KEY, data_key_parts, in_coin_folders
from tickflow.functions.numbers import read_float
from tickflow.functions.records import field_is_string, field_text, split_objects
from tickflow.operators.curate import DEFAULT_COINS, curate_records
from tickflow.operators.landing import landing_records, routable, with_tick_fields


def curate_objects(
    objects: DataFrame, coins: Iterable[str] = DEFAULT_COINS, amount_type: str = "float"
) -> DataFrame:
    """Objects ``(object_key, body)`` to curated ticks of the allowed coins.

    Only keys ``currency=<coin>/year=yyyy/month=MM/day=dd/<name>`` are read.
    """
    return curate_records(landing_records(objects, coins=list(coins), strict_dates=True), amount_type)


def curate_landing_lines(
    lines: DataFrame, coins: Iterable[str] = DEFAULT_COINS, amount_type: str = "float"
) -> DataFrame:
    """Landing JSON lines (``value`` plus folder keys) of the allowed coins to curated ticks."""
    allowed = lines.where(in_coin_folders(F.col("currency"), coins))
    return curate_records(with_tick_fields(allowed, record_col="value"), amount_type)


def curation_counts(objects: DataFrame, coins: Iterable[str] = DEFAULT_COINS) -> DataFrame:
    """Row counts per curation stage, every stage present, in one pass over the objects.

    Stages: ``objects_read, objects_skipped, unsplit_objects, records,
    left_out, written, null_amount, nan_amount``.  Each object expands to its
    records (or one row when it is skipped or does not split), each record
    is checked once, and one global aggregate counts everything.
    """
    coins = list(coins)
    folder = data_key_parts(F.col("object_key"), CURATED_DATA_KEY)["currency"]
    read = F.coalesce(folder.isin(coins), F.lit(False))
    rows = objects.select(read.alias("read"), F.when(read, split_objects(F.col("body"))).alias("recs")).select(
        "read", F.col("recs").isNull().alias("unsplit"), F.posexplode_outer("recs").alias("pos", "record")
    )
    record = F.col("record")
    ok = routable(field_is_string(record, "base"), field_text(record, "timestamp_utc"))
    per_row = rows.select(
        "read",
        "unsplit",
        (F.col("pos").isNull() | (F.col("pos") == 0)).alias("first"),
        record.isNotNull().alias("is_record"),
        (record.isNotNull() & ok).alias("ok"),
        read_float(field_text(record, "amount")).alias("amount"),
    )
    first, is_read, written = F.col("first"), F.col("read"), F.col("ok")
    totals = per_row.agg(
        F.count_if(first & is_read).alias("objects_read"),
        F.count_if(first & ~is_read).alias("objects_skipped"),
        F.count_if(first & is_read & F.col("unsplit")).alias("unsplit_objects"),
        F.count_if("is_record").alias("records"),
        F.count_if(written).alias("written"),
        F.count_if(written & F.col("amount").isNull()).alias("null_amount"),
        F.count_if(written & F.isnan("amount")).alias("nan_amount"),
    )
    return totals.select(
        F.expr(
            "stack(8, 'objects_read', objects_read, 'objects_skipped', objects_skipped,"
            " 'unsplit_objects', unsplit_objects, 'records', records, 'left_out', records - written,"
            " 'written', written, 'null_amount', null_amount, 'nan_amount', nan_amount) as (stage, row_count)"
        )
    ).select("stage", F.col("row_count").cast("long"))
