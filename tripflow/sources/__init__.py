"""Sources and sinks: files, message topics, the keyed table, the search index
and the document collection. Each store is an :class:`Endpoint`, a Spark format
plus options, so one job runs against a live connector or against files."""

from tripflow.sources.endpoints import Endpoint
from tripflow.sources.files import (
    csv_from_lines,
    scan_csv,
    scan_lines,
    scan_parquet,
    write_csv,
    write_lines,
    write_parquet,
)
from tripflow.sources.keyed import KeyedTable, current_rows, scan_keyed_table, write_batch
from tripflow.sources.stores import append_documents, read_documents, replace_index
from tripflow.sources.topic import publish_batch, read_topic

__all__ = [
    "Endpoint",
    "KeyedTable",
    "append_documents",
    "csv_from_lines",
    "current_rows",
    "publish_batch",
    "read_documents",
    "read_topic",
    "replace_index",
    "scan_csv",
    "scan_keyed_table",
    "scan_lines",
    "scan_parquet",
    "write_batch",
    "write_csv",
    "write_lines",
    "write_parquet",
]
