"""Checkpointed Structured Streaming queries.

Every query takes a streaming DataFrame, sink folders and a checkpoint
folder.  File sinks commit each micro-batch through their metadata log, so
a restart after a failure neither loses nor repeats rows; sinks written with
``foreachBatch`` overwrite a folder named after the batch id, so a replayed
batch replaces its own output.  The default trigger is ``availableNow``:
consume everything new since the last run, then stop.  Pass
``trigger={"processingTime": "1 minute"}`` to run continuously.
"""

from tickflow.streaming.queries import (
    await_all,
    start_landing,
    start_outbox,
    start_request_answers,
    start_sink,
)

__all__ = [
    "await_all",
    "start_landing",
    "start_outbox",
    "start_request_answers",
    "start_sink",
]
