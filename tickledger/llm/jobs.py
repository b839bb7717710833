"""Jobs on the text tables: (spark, tables_folder) -> DataFrame."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm import (
    byte_pairs,
    filter_audit,
    languages,
    main_text,
    near_duplicates as near,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    search,
    target_sampling,
    token_counts,
    toxicity,
)
from tickledger.llm.text_features import per_class
from tickledger.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    encoded = byte_pairs.encode_documents(_documents(spark, folder), vocabulary)
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of `limit` tokens."""
    counts = token_counts.count_tokens(_documents(spark, folder), _vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, folder), _vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return quality_rules.judge(documents, spark.read.parquet(table_path(folder, "labels")))


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo `folds`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _labelled(documents: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of about `size` documents of each label, the same ones every time."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    sample = F.broadcast(per_class(known, "doc_id", "label", size))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").toArrow().sort_by([("doc_id", "ascending")])
    return rows["text"], rows["label"].to_numpy().astype(float)


def train_quality(documents: DataFrame, labels: DataFrame, size: int = 2000) -> quality_classifier.QualityModel:
    """A quality classifier learned from about `size` documents of each label."""
    return quality_classifier.train(*_labelled(documents, labels, "quality", size))


def train_toxicity(documents: DataFrame, labels: DataFrame, size: int = 2000) -> toxicity.ToxicityModel:
    """A toxicity classifier learned from about `size` documents of each label."""
    return toxicity.train(*_labelled(documents, labels, "toxic", size))


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    documents, held_out = _documents(spark, folder), fold("doc_id", 5) == 0
    model = train_quality(documents, spark.read.parquet(table_path(folder, "labels")).where(~held_out))
    return quality_classifier.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from learning."""
    documents, held_out = _documents(spark, folder), fold("doc_id", 3) == 1
    model = train_toxicity(documents, spark.read.parquet(table_path(folder, "labels")).where(~held_out))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning.

    The model learns from about `size` documents of each language.
    """
    documents, held_out = spark.read.parquet(table_path(folder, "documents")), fold("doc_id", 4) == 2
    sample = per_class(documents.where(~held_out).select("doc_id", "text", "lang"), "doc_id", "lang", size)
    rows = sample.toArrow().sort_by([("doc_id", "ascending")])
    model = languages.train(rows["text"], rows["lang"].to_pylist())
    return languages.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, with a digest of the others."""
    return repeats.remove_repeats(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and the one document kept of each group."""
    return near.near_duplicates(_documents(spark, folder), min_percent=85)


def similar_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k documents most similar to each hundredth document, by BM25 over its whole text."""
    documents = _documents(spark, folder)
    return search.search(documents, documents.where("doc_id % 100 = 0"), k)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark, with every document's score."""
    return target_sampling.sample_like(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = main_text.main_texts(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, step by step, in every order of the filters."""
    failures = filter_audit.text_failures(spark.read.parquet(table_path(folder, "documents")))
    return filter_audit.audit(failures, spark.read.parquet(table_path(folder, "labels")))
