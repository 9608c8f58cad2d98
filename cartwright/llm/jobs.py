"""Jobs over the corpus tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import decontamination, language, near_duplicates, nearest, overlap, packing, personal_data, quality, search, spelling, token_files, toxicity
from cartwright.llm.tokens import default_tokenizer
from cartwright.session import run_dir
from cartwright.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(table_path(tables_dir, name))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 1,024 tokens: where each piece lies, with a checksum of its ids."""
    pieces = packing.pack(corpus_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, read them back and describe each document from them."""
    target = run_dir(spark, "token_files")
    token_files.write(corpus_table(spark, tables_dir, "documents"), target, default_tokenizer(), end_id=2)
    return token_files.read(spark, target).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = near_duplicates.near_duplicates(corpus_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", near_duplicates.hex_digits(F.col("fingerprint")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, exactly or with up to a fifth of the words or characters edited."""
    return decontamination.find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a checksum of the pattern matches and all spans."""
    found = personal_data.find_personal_data(corpus_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k, _, _ in personal_data.KINDS]
    every = F.array_sort(F.concat("base", "discovered"))
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"), personal_data.listed(every).alias("spans"))


def fold(parts: int) -> Column:
    """Which of ``parts`` equal folds a document is in, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds; ``held_out`` marks the third."""
    docs = corpus_table(spark, tables_dir, "documents")
    learned = docs.where(fold(3) != 1)
    found = language.identify(docs, language.train(learned), language.calibrate(learned))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds; ``held_out`` marks the fifth."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, corpus_table(spark, tables_dir, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.scorer(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four of five folds; ``held_out`` marks the fifth."""
    labels = corpus_table(spark, tables_dir, "labels").where(fold(5) != 0)
    scored = quality.score_quality(corpus_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with the usual form that it is probably a misspelling of."""
    return spelling.spelling_variants(spelling.word_counts(corpus_table(spark, tables_dir, "documents")))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return search.ranked_search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document that shares nearly all shingles of four words with it."""
    return overlap.overlapping(corpus_table(spark, tables_dir, "documents"))
