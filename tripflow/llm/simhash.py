"""Near-duplicates by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is split into ``blocks`` blocks. Two fingerprints that differ in
at most ``distance`` bits agree on at least ``blocks - distance`` whole blocks, so
joining on every choice of that many blocks finds every such pair; the Hamming
distance is then checked. Equal fingerprints count once, however many documents carry
them, and a set of fingerprints that share blocks yields one link per fingerprint to
its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.shared import read_table, stored, unused_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS = 6
#: Fingerprints that one task compares with each other at most; larger sets are split.
MAX_COMPARED = 4096
_SEED = 42
_HASHED_AT_ONCE = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    first, last = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(first), _HASHED_AT_ONCE):
        places = zip(first[k : k + _HASHED_AT_ONCE], last[k : k + _HASHED_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in places], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed BIGINT with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(distance: int, blocks: int = BLOCKS) -> list[int]:
    """For each choice of ``blocks - distance`` blocks, the bits that they cover."""
    if not 0 <= distance < blocks <= 64:
        raise ValueError("needs 0 <= distance < blocks <= 64")
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    covered = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(covered, blocks - distance)]


def _group_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``distance`` bits of each other, directly or
    through others: one for each value but one of every connected group."""
    ends, others = [], []
    rest = values
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                ends.append(np.full(len(found), value))
                others.append(found)
                waiting.extend(found)
    if not ends:
        return values[:0], values[:0]
    return np.concatenate(ends), np.concatenate(others)


def _linked(distance: int):
    """A function for ``mapInArrow`` over rows sorted by (block columns, fp)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
            *keys, fps = columns
            fps = fps.view(np.uint64)
            changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            last = int(changes[-1]) if len(changes) else 0
            held = [c[last:] for c in columns]
            yield from _runs(fps[:last], changes, distance)
        if held is not None:
            yield from _runs(held[-1].view(np.uint64), np.array([len(held[-1])]), distance)

    return link


def _runs(fps: np.ndarray, ends: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of ``fps``; ``ends`` are the runs' ends."""
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    found = [_group_links(fps[a:b], distance) for a, b in zip(starts, ends, strict=True) if b - a > 1]
    if found:
        a, b = (np.concatenate(side) for side in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS,
               max_compared: int = MAX_COMPARED) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` within ``distance`` bits.

    A set of over ``max_compared`` fingerprints that share blocks is dealt into parts,
    and every two parts are compared in a task of their own.
    """
    masks = F.array(*[F.lit(mask) for mask in block_masks(distance, blocks)])
    keyed = fingerprints.select("fp", F.posexplode(masks).alias("choice", "mask")).select(
        "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("block"), "fp"
    )
    large = stored(
        keyed.groupBy("choice", "block").count().where(F.col("count") > max_compared)
        .select("choice", "block", F.ceil(F.col("count") / max_compared).cast("int").alias("parts")),
        "simhash-large-blocks",
    )
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")).otherwise(0)
    other = F.explode(F.when(F.col("parts").isNotNull(), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.lit(0))))
    dealt = (
        keyed.join(large, ["choice", "block"], "left")
        .select("choice", "block", "fp", part.alias("part"), other.alias("other"))
        .select("choice", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fp")
    )
    keys = ["choice", "block", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linked(distance), "a long, b long")


def grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
            blocks: int = BLOCKS) -> DataFrame:
    """(doc_id, text_hash, fp, root, component_id) for every document; near-duplicates
    share ``root``, one of their fingerprints. Null ids are never the smallest."""
    marked = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(F.col("text"), shingle_words).alias("fp")),
        "simhash",
    )
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(classes.select("fp"), distance, blocks)).withColumnRenamed("node", "fp")
    smallest = F.min("first_id").over(Window.partitionBy("root"))
    linked = classes.join(roots, "fp").select("fp", "root", smallest.alias("linked_id"))
    groups = classes.join(linked, "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return marked.join(groups, "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    blocks: int = BLOCKS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id.

    ``fingerprint`` is 16 lower-case hex digits. Documents whose fingerprints differ in
    at most ``distance`` bits are linked; ``component_id`` is the smallest doc_id that
    links reach, the document's own included. Null ids are never the smallest: a
    component without any other id has a null component_id. Texts without words share
    the fingerprint zero and are linked like any others. Repeated rows stay repeated;
    other columns are ignored; an empty table gives an empty one.
    """
    return grouped(docs, shingle_words, distance, blocks).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest
    doc_id. All columns stay.

    Documents are told apart by id and text, so an id that stands for several texts costs
    none of them its group. Rows that repeat both are all kept or all dropped. Where no
    document of a group has an id, those with one of its texts are kept.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = grouped(docs, shingle_words, distance).groupBy("root").agg(F.min(rank).alias("first"))
    kept = stored(firsts.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")), "simhash-kept")
    name = unused_name(docs, "text_hash")
    hashed = docs.withColumn(name, F.xxhash64("text"))
    is_kept = hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed[name] == kept["kept_hash"])
    return hashed.join(kept, is_kept, "left_semi").drop(name)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
