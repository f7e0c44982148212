"""Turn raw documents into tokenised training text in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns token ids.  ``run`` writes every
stage to the shared folder before the next one reads it, so that a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.llm.benchmark_overlap import without_benchmark
from kirana.llm.perplexity_rules import keep_good_documents
from kirana.llm.quality_network import fit_network, keep_good, word_vectors
from kirana.llm.queries import tokenizer_path
from kirana.llm.shingle_join import keep_one_per_group
from kirana.llm.sql_bpe import encode_documents
from kirana.session import scratch_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or their language's perplexity band."""
    return keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a network trained on the labelled ones scores as poor."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    vectors = word_vectors(docs)
    return keep_good(docs, vectors, fit_network(docs, labels, vectors))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken")).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
