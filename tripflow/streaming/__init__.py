"""Structured Streaming sources, sinks and run control.

All streaming jobs are stateless per row except the running totals; progress is
recorded in a checkpoint folder so a restart continues where the last run
stopped. Sinks that are not native to Spark are written per micro-batch through
``foreachBatch``, each batch into its own folder so that a replayed batch
replaces rather than repeats its output.
"""

from tripflow.streaming.sinks import (
    append_documents_stream,
    for_each_batch,
    preview_stream,
    publish_stream,
    resume_stream,
    run_stream,
    upsert_stream,
)
from tripflow.streaming.sources import stream_csv, stream_topic

__all__ = [
    "append_documents_stream",
    "for_each_batch",
    "preview_stream",
    "publish_stream",
    "resume_stream",
    "run_stream",
    "stream_csv",
    "stream_topic",
    "upsert_stream",
]
