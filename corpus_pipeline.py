"""Turns raw documents into packed training sequences, one stored stage after another.

The stages run in order, each over all that the one before it kept: toxic documents go,
one document of each near-duplicate group stays, documents that quote benchmark items go,
personal data gives way to placeholders, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.llm import stages
from cartwright.session import run_dir
from cartwright.sources.tables import table_path

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("keep one of each near-duplicate group", stages.drop_near_duplicates),
    ("drop documents with benchmark items", stages.drop_benchmark_leaks),
    ("mask personal data", stages.mask_personal_data),
    ("pack into sequences", stages.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the rows after each, and return the last result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
