"""Daily peak prices kept current from the record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.numbers import read_float
from tickflow.functions.times import exact_utc_instant, utc_date
from tickflow.operators.ingest import deaggregate
from tickflow.operators.landing import routable, with_tick_fields
from tickflow.operators.peaks import valid_amount
from tickflow.streaming.queries import DEFAULT_TRIGGER

FILES_PER_BATCH = 4
PEAKS_SCHEMA = "base STRING, date DATE, peak FLOAT, peak_datetime TIMESTAMP"


def _best(amount: str, when: str) -> list:
    """The highest amount and the earliest time it occurred, as ``peak`` and ``peak_datetime``."""
    best = F.min(F.struct((-F.col(amount)).alias("below"), F.col(when).alias("at")))
    return [(-best["below"]).alias("peak"), best["at"].alias("peak_datetime")]


def start_live_peaks(stream: DataFrame, peaks_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each coin's peak of each UTC event date current until the query is stopped.

    Peaks are the query's state, which has no time limit, so a tick corrects its
    own date however late it comes.  Each micro-batch files the peaks that it
    touched in a folder of its own, which a replayed batch overwrites, and
    nothing is ever removed that a reader might be reading.
    """
    records = with_tick_fields(deaggregate(stream))
    when, amount = exact_utc_instant(F.col("timestamp_utc")), read_float(F.col("amount"))
    ticks = records.where(routable(F.col("base_is_string"), F.col("timestamp_utc"))).select("base", when.alias("at"), amount.alias("price"))
    counted = ticks.where(valid_amount(F.col("price"))).withColumn("date", utc_date(F.col("at")))
    peaks = counted.groupBy("base", "date").agg(*_best("price", "at"))

    def file_batch(batch: DataFrame, batch_id: int) -> None:
        # dealt anew into few files: coalescing would work out all peaks, and hold their state, in as few tasks
        batch.repartition(FILES_PER_BATCH, "base", "date").write.mode("overwrite").parquet(f"{peaks_dir}/batch={batch_id}")

    return (
        peaks.writeStream.outputMode("update").foreachBatch(file_batch).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER)).start()
    )


def read_live_peaks(spark: SparkSession, peaks_dir: str) -> DataFrame:
    """``base, date, peak, peak_datetime`` as of the last finished micro-batch; peaks only rise, so the best one filed is current."""
    return spark.read.schema(PEAKS_SCHEMA).parquet(peaks_dir).groupBy("base", "date").agg(*_best("peak", "peak_datetime"))
