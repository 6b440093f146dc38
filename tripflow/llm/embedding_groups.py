"""Near-duplicate vectors by an index of pivot permutations.

A few vectors serve as pivots. Each vector is described by the order in which its nearest
pivots follow; vectors at a small angle have nearly the same order. There is an inverted
list for every two pivots, which holds the vectors that have both among their nearest, so
vectors meet in a list exactly if they share at least two pivots there. What meets is
verified by its cosine in double precision.

A vector stands in the list of its two nearest pivots, and in those of pairs that come so
close to them that a linked vector may have them in front. Equal vectors are indexed once,
however many rows carry them. A list yields the number of links of each of its vectors and
one link to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.shared import join_values, read_table, stored

LEAST_COSINE = 0.98
#: Pivots grow with the square root of the vectors, so that lists stay about as long.
LEAST_PIVOTS, MOST_PIVOTS = 64, 1024
#: Vectors that pivots are chosen from, for each pivot.
SAMPLED_PER_PIVOT = 8
#: The nearest pivots of a vector that its lists are made of.
PREFIX = 5
#: How far a pair of pivots may fall behind the nearest two, in standard deviations of what
#: separates two linked vectors.
SLACK = 1.5
#: Vectors of one list that a task compares with each other at most; longer lists are split.
MAX_COMPARED = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1; scaled first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors (all, if there are fewer) that lie far from each other: each is
    the one whose nearest pivot so far is farthest. Copies of one vector give one pivot."""
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def fit_pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """Pivots for ``vectors(vector_hash, vector)``, from a sample of at most
    ``SAMPLED_PER_PIVOT * MOST_PIVOTS`` of them: those with the smallest hashes."""
    count = min(MOST_PIVOTS, max(LEAST_PIVOTS, int(rows**0.5)))
    sample = vectors.orderBy("vector_hash").select("vector").limit(SAMPLED_PER_PIVOT * count).collect()
    return choose_pivots(unit(np.array([r.vector for r in sample], np.float64)), count)


def pivot_lists(vectors: np.ndarray, pivots: np.ndarray, least_cosine: float) -> np.ndarray:
    """For each vector, the lists it stands in (-1: none), each given as the smaller pivot times
    the number of pivots, plus the larger."""
    cosines = vectors @ pivots.T
    count = len(pivots)
    prefix = min(PREFIX, count)
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :prefix]
    near = np.take_along_axis(cosines, nearest, axis=1)
    if count < 2:
        return np.zeros((len(vectors), 1), np.int64)
    slack = SLACK * np.sqrt(1 - least_cosine**2) * cosines.std(axis=1)
    lists = []
    for a in range(prefix):
        for b in range(a + 1, prefix):
            close = near[:, 0] + near[:, 1] - near[:, a] - near[:, b] <= slack
            low, high = np.minimum(nearest[:, a], nearest[:, b]), np.maximum(nearest[:, a], nearest[:, b])
            lists.append(np.where(close | (b == 1), low * count + high, -1))
    return np.stack(lists, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _indexed(pivots: np.ndarray, least_cosine: float):
    """A function for ``mapInArrow`` that adds the column ``lists`` to rows with a ``vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = unit(_matrix(batch.column("vector")).astype(np.float64))
                lists = np.sort(pivot_lists(vectors, pivots, least_cosine), axis=1)
                kept = lists >= 0
                offsets = np.concatenate(([0], np.cumsum(kept.sum(axis=1)))).astype(np.int32)
                column = pa.ListArray.from_arrays(offsets, pa.array(lists[kept].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "lists"])

    return run


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each member's group, for links between ``a`` and ``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, root[a], low)
        np.minimum.at(moved, root[b], low)
        moved = moved[moved]
        if (moved == root).all():
            return root
        root = moved


def compare(this: int, ids: np.ndarray, copies: np.ndarray, sides: np.ndarray | None, lists: np.ndarray, units: np.ndarray,
            least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, links, root) for the vectors of the list ``this`` that are linked there.

    A pair that shares several lists counts in the first. With ``sides``, a boolean for
    each vector, only pairs between the two sides count.
    """
    a, b = np.nonzero(units @ units.T >= least_cosine)
    wanted = a < b if sides is None else (a < b) & (sides[a] != sides[b])
    a, b = a[wanted], b[wanted]
    if not len(a):
        return ids[:0], copies[:0], ids[:0]
    lists = lists[:, (lists >= 0).any(axis=0)]
    first = np.full(len(a), np.iinfo(np.int64).max)
    for k in range(lists.shape[1]):
        own = lists[a, k]
        shared = (lists[b] == own[:, None]).any(axis=1) & (own >= 0)
        first = np.where(shared, np.minimum(first, own), first)
    counted = first == this
    links = np.bincount(a[counted], copies[b[counted]], len(ids)) + np.bincount(b[counted], copies[a[counted]], len(ids))
    root = _groups(len(ids), a, b)
    linked = np.zeros(len(ids), bool)
    linked[a] = linked[b] = True
    return ids[linked], links[linked].astype(np.int64), ids[root[linked]]


RUN = ["label", "list", "low", "high"]


def _compared(least_cosine: float):
    """A function for ``mapInArrow`` over rows sorted by ``RUN``."""

    def columns_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        plain = [batch.column(k).to_numpy(zero_copy_only=False) for k in (*RUN, "vector_no", "copies", "part")]
        column = batch.column("lists")
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        width = PREFIX * (PREFIX - 1) // 2
        lists = np.full((len(column), width), -1, np.int64)
        lists[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
        return [*plain, lists, unit(_matrix(batch.column("vector")).astype(np.float64))]

    def runs(columns: list[np.ndarray], ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, names, low, high, ids, copies, parts, lists, units = columns
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        found = []
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            if b - a > 1:
                sides = parts[a:b] == high[a] if low[a] < high[a] else None
                rows = compare(names[a], ids[a:b], copies[a:b], sides, lists[a:b], units[a:b], least_cosine)
                if len(rows[0]):
                    found.append(rows)
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side)) for side in zip(*found, strict=True)], names=["vector_no", "links", "root"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = columns_of(batch)
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
            changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in columns[: len(RUN)]], axis=0)) + 1
            last = int(changes[-1]) if len(changes) else 0
            yield from runs([c[:last] for c in columns], changes)
            held = [c[last:] for c in columns]
        if held is not None:
            yield from runs(held, np.array([len(held[0])]))

    return run


def find_links(vectors: DataFrame, least_cosine: float = LEAST_COSINE, max_compared: int = MAX_COMPARED) -> DataFrame:
    """(vector_no, links, root) from ``vectors(vector_no, label, copies, vector, lists)``: one row
    for each list in which a vector is linked.

    A list of over ``max_compared`` vectors is dealt into parts; each part, and every two
    parts, are compared on their own.
    """
    listed = vectors.withColumn("list", F.explode("lists"))
    long = stored(
        listed.groupBy("label", "list").count().where(F.col("count") > max_compared)
        .select("label", "list", F.ceil(F.col("count") * 2 / max_compared).cast("int").alias("parts")),
        "long-pivot-lists",
    )
    part = F.coalesce(F.pmod(F.xxhash64("vector_no"), F.col("parts")).cast("int"), F.lit(0))
    others = F.coalesce(F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.lit(0)))
    dealt = (
        listed.join(long, ["label", "list"], "left").withColumn("part", part).withColumn("other", F.explode(others))
        .select("label", "list", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "vector_no", "copies", "part", "lists", "vector")
    )
    return dealt.repartition(*RUN).sortWithinPartitions(*RUN).mapInArrow(
        _compared(least_cosine), "vector_no long, links long, root long"
    )


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """The distinct vectors of each label, numbered, with their copies and smallest vec_id."""
    same = rows.where("vector_hash IS NOT NULL").groupBy("vector_hash").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"),
        F.first("vector").alias("vector"),
    )
    return stored(same.withColumn("vector_no", F.monotonically_increasing_id()), "distinct-vectors")


def near_duplicate_vectors(table: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``table(vec_id, embedding, label)``: vec_id, n_links, component_id, kept.

    Vectors with the same label and a cosine of ``least_cosine`` or more are linked.
    n_links counts the other rows linked to this one; component_id is the smallest vec_id
    that links reach, the row's own included; kept says whether that is its own.

    Rows with a null label are linked to nothing, nor are those whose vector is null, empty
    or zero, or holds a null or a value that is not finite. Vectors whose length isn't the
    table's most common are linked to equal ones only. Repeated rows are linked to each
    other. A null vec_id is never the smallest and not kept. Other columns are ignored; an
    empty table gives an empty one.

    The index is approximate: of random directions with a cosine of 0.98 it finds over 97
    in 100 links, and more the closer the vectors are.
    """
    vector, length = F.col("embedding"), F.size("embedding")
    # Two hashes with different seeds: 128 bits tell vectors apart.
    digest = F.concat(*[F.hex(F.xxhash64(F.lit(seed), "label", length, vector)) for seed in (1, 2)])
    rows = table.select(
        "vec_id", "label", vector.alias("vector"), F.when(F.col("label").isNotNull() & usable(vector), digest).alias("vector_hash")
    )
    distinct = distinct_vectors(rows)
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))

    usual = distinct.where(F.size("vector") == lengths["length"]).select("vector_hash", "vector_no", "label", "copies", "vector")
    pivots = fit_pivots(usual, lengths["count"])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usual.schema)
    indexed = usual.mapInArrow(_indexed(pivots, least_cosine), f"{fields}, lists array<int>")
    found = stored(find_links(indexed.drop("vector_hash"), least_cosine), "vector-links")

    groups = components(found.select(F.col("vector_no").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vector_no")
    firsts = groups.join(distinct.select("vector_no", "first_id"), "vector_no").groupBy("root").agg(F.min("first_id").alias("group_id"))
    links = found.groupBy("vector_no").agg(F.sum("links").alias("links"))
    measured = (
        distinct.select("vector_no", "vector_hash", "copies", "first_id")
        .join(links, "vector_no", "left").join(groups.join(firsts, "root").select("vector_no", "group_id"), "vector_no", "left")
        .select("vector_hash", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("group_id", "first_id").alias("component_id"))
    )
    measured = stored(measured, "vector-groups")
    hashed = rows.select("vec_id", "vector_hash")
    alone = hashed.where("vector_hash IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    both = join_values(hashed.where("vector_hash IS NOT NULL"), measured, "vector_hash", "copies").drop("vector_hash").unionByName(alone)
    return both.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all rows of ``embeddings``, within their labels."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
