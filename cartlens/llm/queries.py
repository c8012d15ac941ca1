"""The document operators applied to a folder of tables.

Each function takes (spark, tables_dir) and reads ``documents`` (doc_id, text, lang, source,
n_chars), some also ``labels`` (doc_id, quality, toxic).  Results have one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.byte_bpe import BytePairCoder
from cartlens.llm.exact_dedup import equal_texts
from cartlens.llm.fingerprint import edited_likeness
from cartlens.llm.frames import read_documents
from cartlens.llm.licences import licence_scan
from cartlens.llm.mixture import words_taken
from cartlens.llm.ngram_join import similarity_join
from cartlens.llm.path_join import near_copies
from cartlens.llm.periodic_runs import periodic_runs
from cartlens.llm.quality import resample
from cartlens.llm.span_dedup import without_repeated_spans
from cartlens.llm.toxicity import toxicity
from cartlens.llm.vector_codes import compressed

RANKS = "byte_bpe_multi_50k.tiktoken"


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every text's token ids and of what they decode to.  The
    folder of rank files defaults to the environment variable TOKENIZER_DIR."""
    coder = BytePairCoder(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    coded = read_documents(spark, tables_dir).select("doc_id", coder.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that texts consist of or state in a line."""
    return licence_scan(read_documents(spark, tables_dir))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    return words_taken(read_documents(spark, tables_dir))


def select_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of each document for good text, and whether it is kept."""
    kept = resample(read_documents(spark, tables_dir), _labels(spark, tables_dir))
    return kept.select("doc_id", "log_weight", "kept")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are."""
    return edited_likeness(read_documents(spark, tables_dir))


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of each document, and its number of links."""
    return similarity_join(read_documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text repeats strings of 100 bytes, and a digest of the rest."""
    cleaned = without_repeated_spans(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those that are equal but for white space."""
    return equal_texts(read_documents(spark, tables_dir))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each text."""
    return toxicity(read_documents(spark, tables_dir), _labels(spark, tables_dir))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies of each document, by sets of three-word n-grams."""
    return near_copies(read_documents(spark, tables_dir))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest one, and digests of all runs and
    of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = periodic_runs(docs).withColumn("longest", longest)
    period = -F.col("longest.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of each vector with its error, and the errors added up by label."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return compressed(vectors).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256"
    )
