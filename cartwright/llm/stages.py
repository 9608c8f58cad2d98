"""Stages of a corpus pipeline: each takes ``(spark, docs, tables_dir)`` and returns a DataFrame.

``docs`` has the columns of the documents table, and all stages but the packing return them
unchanged in number and order. Lists of documents to drop are stored first, so Spark knows
their size and sends them to the tasks, or joins by shuffle where they are too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from cartwright.llm.jobs import corpus_table
from cartwright.llm.tokens import default_tokenizer
from cartwright.operators.dedup import first_per_key
from cartwright.sources.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under one half, learned from the labels table."""
    model = toxicity.train(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.scorer(docs, model)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, once.

    Documents without a doc_id belong to no group and stay.
    """
    known = docs.where("doc_id is not null")
    groups = materialize(near_duplicates.near_duplicates(known).select("doc_id", "component_id"), spark, "near_duplicate_groups")
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), spark, "near_duplicates")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return first_per_key(kept.where("doc_id is not null"), ["doc_id"]).unionByName(kept.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that quote no item of the benchmark table; those without a doc_id stay."""
    leaks = decontamination.find_leaks(docs, corpus_table(spark, tables_dir, "benchmark"))
    dropped = materialize(leaks.select("doc_id").distinct(), spark, "benchmark_leaks")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1,024."""
    return packing.pack(docs, default_tokenizer())
