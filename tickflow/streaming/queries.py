"""Streaming sinks for the tick pipelines.

* landing:      routed ticks as JSON lines partitioned by coin and day;
* dead letters: failed payloads and objects partitioned by arrival hour
  and error type, in a folder beside (never inside) the landing root;
* curated:      typed ticks as Parquet partitioned by coin and hour;
* outbox:       alerts, appended; readers keep one row per ``alert_id``;
* answers:      max-price answers, one folder per micro-batch.

All of them are stateless per record (no watermark or keyed state is
needed): the landing, curation and alert rules look at one record at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from threading import Condition

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickflow.functions.keys import coin_folder
from tickflow.operators import ingest
from tickflow.operators.curate import PARTITION_COLUMNS
from tickflow.session import by_folder

DEFAULT_TRIGGER = {"availableNow": True}


def start_sink(
    frame: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Iterable[str] = (),
    trigger: dict | None = None,
    name: str | None = None,
    max_records_per_file: int | None = None,
    files_per_folder: int = 1,
    apart: int = 0,
) -> StreamingQuery:
    """Append ``frame`` to the file sink at ``path`` with its own checkpoint.

    With ``partition_by``, rows are hash-partitioned on the folder columns
    first, so each task writes whole folders (or ``files_per_folder``
    shares of each).  A micro-batch bounds how much one folder receives
    per trigger; bound it further with ``maxFilesPerTrigger`` on the source.
    """
    partition_by = list(partition_by)
    if partition_by:
        frame = by_folder(frame, partition_by, files_per_folder, apart)
    writer = frame.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for every query to stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


class ObservedTotals(StreamingQueryListener):
    """Rows and bytes that queries observed, summed over every micro-batch.

    Add it with ``spark.streams.addListener`` before the queries start.
    """

    def __init__(self) -> None:
        self._sums: dict[str, dict[str, int]] = {}
        self._ended: set[str] = set()
        self._news = Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._news:
            for name, row in (event.progress.observedMetrics or {}).items():
                sums = self._sums.setdefault(name, {})
                for key, value in row.asDict().items():
                    sums[key] = sums.get(key, 0) + int(value or 0)

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def totals(self, ended: Iterable[StreamingQuery] = (), timeout: float = 60) -> dict[str, dict[str, int]]:
        """The sums so far; those of the ``ended`` queries are waited for until complete."""
        runs = {str(query.runId) for query in ended}
        with self._news:
            if not self._news.wait_for(lambda: runs <= self._ended, timeout):
                raise TimeoutError("the queries' last progress did not arrive")
            return {name: dict(sums) for name, sums in self._sums.items()}


def start_landing(
    stream: DataFrame, landing_root: str, checkpoint: str, trigger: dict | None = None,
    max_records_per_file: int | None = None, files_per_folder: int = 1,
) -> StreamingQuery:
    """Land routed ticks of a record stream as JSON lines by coin and event date.

    Each micro-batch reports ``landed`` rows and bytes in its progress.
    """
    lines = ingest.landing_lines(ingest.routing_keys(ingest.deaggregate(stream)))
    lines = lines.withColumn("currency", coin_folder(F.col("currency"))).observe(
        "landed", F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("value")).alias("bytes")
    )
    return start_sink(
        lines, landing_root, checkpoint, fmt="text", partition_by=ingest.LANDING_PARTITIONS, trigger=trigger,
        max_records_per_file=max_records_per_file, files_per_folder=files_per_folder,
    )


def start_outbox(alerts: DataFrame, outbox_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append alerts to the outbox folder."""
    return start_sink(alerts, outbox_dir, checkpoint, trigger=trigger)


def start_request_answers(
    requests: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    answers_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Answer each micro-batch of requests with ``answer`` and store it under ``batch=<id>``.

    A batch replayed after a failure overwrites its own folder, so every
    request is answered once in the stored result.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answer(batch).write.mode("overwrite").parquet(f"{answers_dir}/batch={batch_id}")

    return (
        requests.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
