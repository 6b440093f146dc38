"""Search index and document collection sinks.

Offline both are JSON lines under a folder. The index is replaced as a whole on
every export; the collection is appended to, one sub-folder per write batch, so
a retried batch rewrites only its own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.functions.json import DOCUMENT_OPTIONS
from tripflow.sources.endpoints import Endpoint


def replace_index(df: DataFrame, index: Endpoint) -> None:
    """Replace the index's contents with the rows of ``df``; no document id is mapped,
    so a rerun leaves the same documents."""
    writer = df.write.format(index.format).options(**index.options).mode("overwrite")
    if index.is_files:
        writer.options(**DOCUMENT_OPTIONS).save(index.path)
    else:
        writer.save()


def append_documents(df: DataFrame, collection: Endpoint, batch_id: int | None = None, writer: str = "") -> None:
    """Append every row as one document; nothing is de-duplicated. A batch that the same
    ``writer`` writes again replaces its own documents."""
    if not collection.is_files:
        df.write.format(collection.format).options(**collection.options).mode("append").save()
        return
    if batch_id is None:
        df.write.mode("append").options(**DOCUMENT_OPTIONS).json(collection.path)
    else:
        df.write.mode("overwrite").options(**DOCUMENT_OPTIONS).json(f"{collection.path}/batch={writer}{batch_id:012d}")


def read_documents(spark: SparkSession, store: Endpoint, schema: StructType) -> DataFrame:
    """Read an index or collection back under a declared schema."""
    if not store.is_files:
        return spark.read.format(store.format).options(**store.options).schema(schema).load()
    return (spark.read.schema(schema).options(**DOCUMENT_OPTIONS).option("recursiveFileLookup", "true")
            .json(store.path))
