"""Corpus jobs over stored tables: each takes a session and the folder that holds the tables.

They read ``documents`` and, where a job needs them, ``benchmark`` and ``labels``.
The tokenizer files are in the folder that TOKENIZER_DIR names, unless a job is
given another one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import collocations as phrases
from feedlake.llm import hard_negatives as negatives
from feedlake.llm import decontamination, fingerprints, language, licenses, near_dedup, packing, personal_data, pieces, quality, sharding, substring_dedup

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def held_out() -> Column:
    """A third of all documents, by a checksum of their id: models never learn from these."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_folder(tokenizers))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under shingle similarity of 0.85 or more, and the one that is kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items they are from."""
    found = decontamination.benchmark_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter(F.split("base", ","), lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(docs, quality.learn(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share long passages with others, and where those are."""
    return substring_dedup.repeated_passages(_table(spark, folder, "documents"))


def fingerprint_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it stands up to an edit of a quarter of the text."""
    return fingerprints.edit_resistance(_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out()), piece_model(tokenizers))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def piece_model(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizer_folder(tokenizers), "piece_bpe_32k.model")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document out of 40 that hold the same number of rows, give or take one."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they stand for, as checksums."""
    found = pieces.encode_pieces(_table(spark, folder, "documents"), piece_model(tokenizers))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near rows of other labels for every hundredth vector and its best positives.

    Every seventh label is moved on by one, as a stand-in for noisy labels.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = _table(spark, folder, "embeddings").where(F.forall("embedding", finite)).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return phrases.collocations(_table(spark, folder, "documents"))
