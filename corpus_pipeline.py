"""The corpus pipeline: from raw documents to encoded, decontaminated, pseudonymous text.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns a
DataFrame, which ``run`` writes as Parquet in the session's shared folder and reads back
as the next step's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import bpe, decontamination, pseudonyms, simhash, weak_labels
from tripflow.llm.shared import read_table, stored


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the texts that the weakly supervised quality classifier rejects."""
    return weak_labels.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that hold items of ``benchmark``."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With pseudonyms for personal values in the texts."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return bpe.token_digests(docs, bpe.read_rank_file())


STAGES = [
    ("quality classifier", reject_junk),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
