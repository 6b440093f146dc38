"""Helpers shared by the text operators: tables, samples and working copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.workspace import new_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage (a lost executor costs no recomputation of what came before) and
    gives the planner the table's true size, so it broadcasts only what is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_values(rows: DataFrame, values: DataFrame, key: str, copies: str, hot_share: int = 1000) -> DataFrame:
    """``rows`` inner-joined with ``values``, which holds each ``key`` once and in ``copies``
    the number of rows that carry it.

    Rows with a common key don't gather in one task: keys of over ``1 / hot_share`` of all
    rows are fewer than ``hot_share``, so they are broadcast. Both tables are read twice.
    """
    total = values.agg(F.sum(copies)).first()[0] or 0
    is_hot = F.col(copies) * hot_share > total
    hot, rare = values.where(is_hot).drop(copies), values.where(~is_hot).drop(copies)
    among_rare = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rare, key)
    return rows.join(F.broadcast(hot), key).unionByName(among_rare)


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int, *more: str
) -> list[tuple]:
    """Texts, 0/1 labels and the columns ``more`` of a bounded, repeatable sample of rows to
    learn from.

    Takes, of each class, the ``per_class`` rows with the smallest hash of their id,
    leaving out the held-out third. Texts over ``max_chars`` are not learned from, so
    at most ``2 * per_class * max_chars`` characters reach the driver. ``docs`` needs
    ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and the label column.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(~held_out(F.col("doc_id")))
    by_hash = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("y") == y).orderBy(by_hash, "doc_id").limit(per_class) for y in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))
    rows = (
        docs.select("doc_id", "text", *more)
        .where(F.length("text") <= max_chars)
        .join(sample, "doc_id")
        .select("doc_id", "text", "y", *more)
        .collect()
    )
    return [(r.text, r.y, *(r[name] for name in more)) for r in sorted(rows, key=lambda r: (str(r.doc_id), r.text))]
