"""From raw documents to packed training sequences, in five stages.

Documents of poor quality and toxic ones go, one document of each group of near
duplicates stays, passages that an earlier document holds are cut out, and what
is left is packed. Each stage is a function of (spark, docs, tables_folder); all
but the last return the columns of documents.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm import jobs, near_duplicates, packing, quality_classifier, repeats, toxicity
from tickledger.llm.id_filter import split_by_ids
from tickledger.session import run_dir
from tickledger.sources.tables import table_path

LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.7
LEAST_SIMILAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from the labels, rejects."""
    model = jobs.train_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return quality_classifier.keep_good(docs, model, LEAST_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier, learned from the labels, rejects."""
    model = jobs.train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return toxicity.drop_toxic(docs, model, LEAST_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, LEAST_SIMILAR_PERCENT)
    dropped = groups.where("NOT kept").select("doc_id").distinct().checkpoint()
    unsure, single = split_by_ids(docs, dropped)
    return single.union(unsure.join(dropped, "doc_id", "left_anti").select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 20 words or more that an earlier document holds; the rest of each text stays as it is."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = repeats.remove_repeats(docs, carry=others)
    left = cut.select("doc_id", F.col("rest").alias("text"), *(F.col("carried")[name].alias(name) for name in others))
    if "n_chars" in others:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece, with its ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a tables folder; each stage is stored before the next one reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
