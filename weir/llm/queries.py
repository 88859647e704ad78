"""The operators of this package over the landed ``documents`` table.

Every function takes a session and the folder of the tables, and returns one row
per document unless it says otherwise. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm import (bpe, licenses, near_duplicates, packing, quality, search, secrets, sharding, target_resampling,
                      token_counts, toxicity)
from weir.llm.texts import read

#: Documents with more tokens than this are flagged.
TOKEN_LIMIT = 2048
SHARDS = 24
#: Documents with this toxicity score or more are called toxic.
TOXIC_FROM = 0.7


def _names(spans: str) -> F.Column:
    """Distinct labels of a list of spans, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and labels of every document, with how sure the labels are."""
    found = licenses.scan_licenses(read(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        _names("phrases").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("phrases.label", "detections.label"))), ",").alias("labels"),
        "score",
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(read(spark, sf_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets: counts of the fixed shapes, a digest, all spans."""
    found = secrets.scan_secrets(read(spark, sf_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for each document whose id is divisible by 100."""
    docs = read(spark, sf_dir, "documents")
    return search.search(docs, docs.filter("doc_id % 100 = 0"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document and digests of its token ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(read(spark, sf_dir, "documents"), path, digests=True)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which bin (training sequence) holds each document, one row per piece."""
    return packing.pack_documents(read(spark, sf_dir, "documents"))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their importance weights."""
    return quality.sample_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of three-word shingles in common."""
    return near_duplicates.near_duplicates(read(spark, sf_dir, "documents"), percent=85, width=3)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot; all shards hold the same number of rows, give or take one."""
    dealt = sharding.assign_shards(read(spark, sf_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the other third can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels").filter(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document looks like the benchmark's texts, and the tenth drawn by that."""
    return target_resampling.resample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"), longest=1)
