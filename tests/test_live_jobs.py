"""Live peaks, missed alerts and the fields of landing records."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tickflow.jobs import  streams
from tickflow.operators.ingest import deaggregate
from tickflow.operators.landing import with_tick_fields
from tickflow.operators.peaks import daily_peaks
from tickflow.plans.curate import curate_records
from tickflow.sources.stream import consume
from tickflow.sources.tables import read_table, read_table_stream
from tickflow.streaming.peaks import read_live_peaks, start_live_peaks
from tickflow.streaming.queries import await_all


def peaks_in_batch(records):
    ticks = curate_records(with_tick_fields(deaggregate(records)))
    return {(r.base, r.date): (r.peak, r.peak_datetime) for r in daily_peaks(ticks).collect()}


def by_day(rows):
    found = rows.collect()
    out = {(r.base, r.date): (r.peak, r.peak_datetime) for r in found}
    assert len(out) == len(found)
    return out


def test_live_peaks_match_a_batch(spark, medium_dir):
    assert by_day(streams.live_peaks(spark, medium_dir)) == peaks_in_batch(read_table(spark, medium_dir, "tick_stream"))


def test_live_peaks_are_worked_out_by_many_tasks(spark, small_dir, tmp_path):
    await_all(start_live_peaks(read_table_stream(spark, small_dir, "tick_stream"), str(tmp_path / "peaks"), str(tmp_path / "checkpoint")))
    assert len(list((tmp_path / "peaks" / "batch=0").glob("part-*.parquet"))) > 1


def test_live_peaks_only_rise_and_survive_restarts(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "tick_stream")
    before = {}
    for share in (2, 0, 1, 0):  # the last share is delivered twice
        records.where(F.pmod(F.xxhash64("partition_key"), F.lit(3)) == share).write.mode("append").parquet(str(tmp_path / "stream"))
        await_all(start_live_peaks(consume(spark, str(tmp_path / "stream"), 1), str(tmp_path / "peaks"), str(tmp_path / "checkpoint")))
        now = by_day(read_live_peaks(spark, str(tmp_path / "peaks")))
        assert set(before) <= set(now) and all(now[k][0] >= before[k][0] for k in before)
        before = now
    assert before == peaks_in_batch(records)


def fields_of(bodies):
    """Counted with Python's own JSON reader."""
    kinds = {str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    found, reader = Counter(), json.JSONDecoder(object_pairs_hook=list)
    for body in bodies:
        at = 0
        while (at := len(body) - len(body[at:].lstrip(" \t\r\n"))) < len(body):
            pairs, at = reader.raw_decode(body, at)
            found.update({(name, kinds[type(value)]) for name, value in pairs})
    return found
