"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document or
page.  Models learn from the rows of a fixed part of the ids; ``held_out``
marks the others, so their rows measure accuracy.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.benchmark_overlap import benchmark_hits, contaminated
from kirana.llm.language_dictionaries import identify_language, learn_dictionaries
from kirana.llm.license_rules import find_licences
from kirana.llm.page_text import extract_pages
from kirana.llm.quality_network import GOOD_FROM, fit_network, score_quality, word_vectors
from kirana.llm.shard_shuffle import read_shards, write_shards
from kirana.llm.shingle_join import near_copies
from kirana.llm.sql_bpe import encode_documents
from kirana.llm.steps import written
from kirana.llm.token_store import read_tokens, write_tokens
from kirana.llm.toxic_terms import TOXIC_FROM, learn_terms, score_toxicity
from kirana.llm.vector_codes import compress_vectors
from kirana.llm.word_runs import find_word_runs
from kirana.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by compression against learned dictionaries."""
    documents = _table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(documents.where(~_held_out(3, 1)))
    found = identify_language(documents, dictionaries, extra={"held_out": _held_out(3, 1)})
    return found.select("doc_id", "held_out", "lang_pred", "score", "reliable")


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    hits = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of 0.75 or more."""
    return near_copies(_table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return extract_pages(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from word vectors and a small network."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    vectors = word_vectors(documents)
    network = fit_network(documents, labels.where(~_held_out(4, 2)), vectors)
    scored = score_quality(documents, vectors, network, extra={"held_out": _held_out(4, 2)})
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store and read them back."""
    path = f"{scratch_dir(spark, 'token-store')}/tokens"
    write_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_tokens(spark, path).drop("ids")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document from a learned, misspelling-tolerant lexicon."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = learn_terms(documents, labels.where(~_held_out(5, 0)))
    scored = score_toxicity(documents, model, extra={"held_out": _held_out(5, 0)})
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "terms"
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states."""
    return find_licences(_table(spark, data_dir, "documents"))


def shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shuffled shards and tell each one's shard and slot.

    ``law`` names what holds for the shards: their numbers of ``rows`` differ
    by one at most.  Another number of shards deals all rows anew, so
    ``grown_shard`` is null.
    """
    source, target = f"{data_dir}/documents.parquet", f"{scratch_dir(spark, 'shards')}/documents"
    write_shards(spark, source, target, shards=8)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, source, target).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def summarize_word_runs(documents: DataFrame) -> DataFrame:
    """Number of word runs of every document, the run with most periods, and digests of all runs and of the collapsed text."""
    found = find_word_runs(documents)
    # Fractions are compared exactly, as products; the runs come by start and period.
    best = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda a, r: F.when(r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their squared error alone and summed per label."""
    codes, books = compress_vectors(_table(spark, data_dir, "embeddings"), keep=["label"])
    codes = written(codes)
    digest = hashlib.sha256(",".join(map(str, books.astype(int).ravel().tolist())).encode()).hexdigest()
    totals = written(codes.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
