"""Streaming sinks and run control."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.functions.json import DOCUMENT_OPTIONS
from tripflow.sources.endpoints import Endpoint
from tripflow.sources.keyed import KeyedTable, write_batch
from tripflow.sources.stores import append_documents
from tripflow.sources.topic import publish_batch


def writer_id(checkpoint: str) -> str:
    """A short name for the stream that keeps its progress in ``checkpoint``. Batch ids
    count from 0 for every checkpoint, so batch folders carry this name too."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def resume_stream(writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Record progress in ``checkpoint``: a restart continues from the last
    committed micro-batch, so a rerun adds nothing and new input adds only itself."""
    return writer.option("checkpointLocation", checkpoint)


def for_each_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> DataStreamWriter:
    """Hand each micro-batch, with its batch id, to a batch writer."""
    return resume_stream(stream.writeStream.foreachBatch(write), checkpoint)


def publish_stream(stream: DataFrame, topic: Endpoint, checkpoint: str) -> DataStreamWriter:
    """Publish the ``value`` column of every row: at least once on Kafka, as its sink
    does, and exactly once on a file topic, where a replayed batch is recognised."""
    if topic.format == "kafka":
        return resume_stream(stream.select("value").writeStream.format("kafka").options(**topic.options), checkpoint)
    writer = writer_id(checkpoint)
    return for_each_batch(
        stream.select("value"), lambda batch, batch_id: publish_batch(batch, topic, batch=f"{writer}-{batch_id:012d}"), checkpoint
    )


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str) -> DataStreamWriter:
    """Upsert rows (key, value and version columns) into a keyed table."""
    return for_each_batch(stream, lambda batch, batch_id: write_batch(batch, table, batch_id, writer=writer_id(checkpoint)),
                          checkpoint)


def append_documents_stream(stream: DataFrame, collection: Endpoint, checkpoint: str) -> DataStreamWriter:
    """Append every row to a document collection; a replayed batch replaces its own
    documents, so a restart appends nothing twice."""
    return for_each_batch(
        stream, lambda batch, batch_id: append_documents(batch, collection, batch_id, writer_id(checkpoint)), checkpoint
    )


def preview_stream(stream: DataFrame, shown: Endpoint, checkpoint: str) -> DataStreamWriter:
    """Show every row of each micro-batch as a line of text, cells untruncated and NULLs
    written out, in a folder for the micro-batch under ``shown``.

    Each task writes its own rows, so a micro-batch of any size can be shown; to follow the
    stream, read the newest folder. A replayed batch is shown once.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        text = batch.select(F.to_json(F.struct("*"), {**DOCUMENT_OPTIONS, "ignoreNullFields": "false"}).alias("value"))
        text.write.mode("overwrite").text(f"{shown.path}/batch={writer_id(checkpoint)}{batch_id:012d}")

    return for_each_batch(stream, show, checkpoint)


def run_stream(writer: DataStreamWriter, until: str | float | None = "available") -> StreamingQuery:
    """Start a stream and run it.

    ``"available"`` processes what is available now, then stops (the default for
    jobs that are a step of a batch pipeline); a number of seconds runs it that
    long and stops it, drained or not; ``None`` runs until stopped elsewhere.
    """
    if until == "available":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.start()
    if until is None:
        query.awaitTermination()
        return query
    query.awaitTermination(float(until))
    query.stop()
    return query
