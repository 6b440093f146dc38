"""How the filters of a corpus interact, whatever the order they are applied in.

For each part of the corpus and each filter there is a posting list: the sorted numbers of
the rows that fail the filter. What a filter removes after others is a difference of
unions of such lists. Lists are cut into ranges of row numbers, so that no task holds a
whole part, and within a range they are merged by galloping: the places of the shorter
list are found in the longer one by binary search. Only sizes leave a range; sums over the
ranges give every count, for every order of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import join_values, read_table, stored

#: A: short; B: repetitive; C: shouting; D: markup; E: a copy of an earlier document.
FILTERS = "ABCDE"
#: Lists of documents that a filter should not remove, and of those that it should.
GOOD, TOXIC = "good", "toxic"
#: Row numbers in one range, and so in one posting list, at most.
RANGE_ROWS = 1 << 16

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP = b"#$%&*|"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8. A null text is empty.

    Words are runs without ASCII white space.
    """
    data = (text or "").encode()
    words = data.split()
    characters = len(data.translate(None, _CONTINUATION_BYTES))
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2
        | (len(data.translate(None, _MARKUP)) < len(data)) << 3
    )


def text_failures_column(text: Column) -> Column:
    """``text_failures`` of a text column."""

    @F.pandas_udf("int")
    def failures_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_failures(t) for t in texts], dtype="int32")

    return failures_of.asNondeterministic()(text)


def failures(docs: DataFrame) -> DataFrame:
    """(row, part, doc_id, text_hash, failed): the documents, numbered, with the failures of
    their texts. ``part`` is the source, '' where it is null."""
    text = F.coalesce("text", F.lit(""))
    return stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            "doc_id",
            F.sha2(text, 256).alias("text_hash"),
            text_failures_column(text).alias("failed"),
        ),
        "filter-failures",
    )


def posting_lists(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, id_range, list, ids) from ``failures``: the sorted row numbers, in each range, of
    the rows that fail each filter, and of the rows with good and with toxic labels."""
    by_text = [
        F.when(F.col("failed").bitwiseAND(1 << k) > 0, F.lit(name)) for k, name in enumerate(FILTERS[:-1])
    ]
    failed = rows.select("part", "row", F.explode(F.array_compact(F.array(*by_text))).alias("list"))
    copied = rows.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copied = stored(copied.where("copies > 1"), "copied-texts")
    copies = join_values(rows.select("text_hash", "doc_id", "part", "row"), copied, "text_hash", "copies")
    copies = copies.where("doc_id > first_id").select("part", "row", F.lit(FILTERS[-1]).alias("list"))
    labelled = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marks = F.array_compact(F.array(F.when(F.col("quality") == 1, F.lit(GOOD)), F.when(F.col("toxic") == 1, F.lit(TOXIC))))
    labelled = labelled.select("doc_id", F.explode(marks).alias("list"))
    marked = rows.select("doc_id", "part", "row").join(labelled, "doc_id").select("part", "row", "list")
    id_range = F.floor(F.col("row") / RANGE_ROWS)
    return (
        failed.unionByName(copies).unionByName(marked)
        .groupBy("part", id_range.alias("id_range"), "list")
        .agg(F.sort_array(F.collect_list("row")).alias("ids"))
    )


def gallop(ids: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the sorted ``other`` belongs in the sorted ``ids``, and whether it is there."""
    places = np.searchsorted(ids, other)
    found = np.zeros(len(other), bool)
    inside = places < len(ids)
    found[inside] = ids[places[inside]] == other[inside]
    return places, found


def union(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without repeats."""
    longer, shorter = (one, two) if len(one) >= len(two) else (two, one)
    places, found = gallop(longer, shorter)
    return np.insert(longer, places[~found], shorter[~found])


def common(one: np.ndarray, two: np.ndarray) -> int:
    """How many ids two sorted lists share."""
    longer, shorter = (one, two) if len(one) >= len(two) else (two, one)
    return int(gallop(longer, shorter)[1].sum())


def union_sizes(lists: dict[str, np.ndarray]) -> list[tuple[int, int, int, int]]:
    """(filters, size, good, toxic) for each set of filters, given as bits: the size of the
    union of their lists, and how many labelled rows are in it."""
    none = np.zeros(0, np.int64)
    good, toxic = lists.get(GOOD, none), lists.get(TOXIC, none)
    unions = [none]
    for chosen in range(1, 1 << len(FILTERS)):
        newest = chosen.bit_length() - 1
        unions.append(union(unions[chosen ^ (1 << newest)], lists.get(FILTERS[newest], none)))
    return [(k, len(ids), common(ids, good), common(ids, toxic)) for k, ids in enumerate(unions)]


def _range_sizes(table: pa.Table) -> pa.Table:
    ids = [np.asarray(row.values) for row in table.column("ids")]
    sizes = union_sizes(dict(zip(table.column("list").to_pylist(), ids, strict=True)))
    columns = [pa.array(column, pa.int64()) for column in zip(*sizes, strict=True)]
    part = pa.array([table.column("part")[0].as_py()] * len(sizes), pa.string())
    return pa.Table.from_arrays([part, *columns], names=["part", "filters", "size", "good", "toxic"])


def filter_steps() -> list[tuple[str, int, int, int, int]]:
    """(filter_order, step, filter, before, after) for each step of each order; the last three
    are sets of filters given as bits."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append(("".join(order), step, bit, before, before | bit))
            before |= bit
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: part, filter_order, step, and ``COUNTS``.

    A part is a value of ``source``, '' for null. Counts are of the part's documents: kept
    after the step; removed by it; redundant, which fail its filter but were removed
    before; unique_fails, which fail no other filter; good_lost and toxic_lost, which it
    removes with the label quality 1 or toxic 1. shapley adds up what the step's filter
    removes over all orders.

    Filter E fails documents whose text a document of any part with a smaller doc_id has
    too. Rows count singly, even if they repeat a doc_id; one without a doc_id never fails
    E and has no label. A doc_id that is labelled twice has the higher label. Null texts
    are empty. Other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    rows = failures(docs)
    lists = posting_lists(rows, labels)
    sizes = lists.groupBy("part", "id_range").applyInArrow(
        _range_sizes, "part string, filters long, size long, good long, toxic long"
    )
    sizes = stored(
        sizes.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("size", "good", "toxic")]), "filter-unions"
    )
    by_set = F.map_from_entries(F.collect_list(F.struct("filters", F.struct("size", "good", "toxic"))))
    unions = sizes.groupBy("part").agg(by_set.alias("unions"))
    parts = rows.groupBy("part").agg(F.count("*").alias("documents")).join(unions, "part", "left")

    steps = F.broadcast(
        spark.createDataFrame(
            [(k, *step) for k, step in enumerate(filter_steps())],
            "step_no int, filter_order string, step int, filter long, before long, after long",
        )
    )
    every = (1 << len(FILTERS)) - 1

    def within(filters: Column, what: str = "size") -> Column:
        return F.coalesce(F.col("unions")[filters][what], F.lit(0))

    def removed(what: str = "size") -> Column:
        return within(F.col("after"), what) - within(F.col("before"), what)

    counted = (
        parts.withColumn("step_no", F.explode(F.sequence(F.lit(0), F.lit(len(filter_steps()) - 1))))
        .join(steps, "step_no")
        .select(
            "part", "filter_order", "step", "filter",
            (F.col("documents") - within(F.col("after"))).alias("kept"),
            removed().alias("removed"),
            (within(F.col("filter")) - removed()).alias("redundant"),
            (within(F.lit(every)) - within(F.lit(every) - F.col("filter"))).alias("unique_fails"),
            removed("good").alias("good_lost"),
            removed("toxic").alias("toxic_lost"),
        )
    )
    totals = counted.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return counted.join(totals, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters audited on all documents, by source."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
