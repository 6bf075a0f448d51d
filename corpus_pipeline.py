"""Prepare a corpus for training: from raw documents to packed sequences.

``run`` applies the stages in order.  Each stage gets what its predecessor kept,
written as Parquet and read again, so a lost executor repeats one stage's tasks only.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import corpus_jobs, decontamination, language, near_dedup, packing, personal_data
from feedlake.session import freeze, new_run_folder, temporary_tables


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in one of the languages that labels teach; those without letters and those unlike all of them go."""
    model = language.learn(docs, corpus_jobs.piece_model())
    return language.keep_familiar(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with benchmark passages cut out of their texts."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack_documents(docs, corpus_jobs.tokenizer_folder())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; only the result's table stays in the workspace."""
    result = new_run_folder(spark, "sequences")
    with temporary_tables(spark):
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        for name, stage in STAGES[:-1]:
            docs = freeze(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        STAGES[-1][1](spark, docs, sf_dir).write.parquet(result)
    return spark.read.parquet(result)
