"""Packing and sharding: every token and row has one place, and the places are full."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedlake.llm import packing, sharding
from feedlake.llm.tokens import encode

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("shard", StringType())])


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def _docs(spark, n=60):
    rows = [(i, "one two three " * (i % 13), "x") for i in range(n)] + [(n, None, None), (n + 1, "", None), (n + 2, "naïve 東京 <|endoftext|> " * 90, None)]
    return spark.createDataFrame(rows, DOCS)


def test_both_tokenizers_agree(tokenizers):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    exact.encode_special_tokens = True
    for text in ["", "It's  a\n\n test\t", "Èleve ña £5 – ok", "東京 42", "a" * 3000, " " * 1500 + "x", "<|endoftext|>"]:
        assert encode(text, tokenizers).tolist() == [*exact.encode(text, add_special_tokens=False).ids, 0]


def test_sequences_are_gapless_and_round_trip(spark, tokenizers):
    docs, capacity = _docs(spark), 64
    plan = packing.pack_documents(docs.repartition(3), tokenizers, capacity, bins_per_task=20)
    rows = plan.collect()
    sequences = {r.sequence_id: r.input_ids for r in packing.sequence_ids(docs, plan, tokenizers).collect()}
    texts = {r.doc_id: encode(r.text, tokenizers).tolist() for r in docs.collect()}
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset : r.offset + r.length])
        assert r.piece == 0 or r.length == capacity
    assert found == texts
    total = sum(map(len, texts.values()))
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= capacity
    assert len(sequences) <= 1.1 * total / capacity + 1


def test_empty_tables(spark, tokenizers):
    none = _docs(spark).limit(0)
    assert packing.pack_documents(none, tokenizers).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0


@pytest.mark.parametrize("n", [0, 5, 200])
def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, n):
    placed = sharding.shard_documents(_docs(spark, n), 7, points=20)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(slots.get(s, [])) for s in range(7)]
    assert sum(counts) == n + 3 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_and_null_keys_are_placed_too(spark):
    rows = spark.createDataFrame([(None, 1), (7, 1), (7, 1), (7, 2)] * 5, "k long, v int")
    placed = sharding.balanced_shards(rows, "k", 4, points=5)
    assert placed.count() == 20
    assert placed.select("shard", "slot").distinct().count() == 20


def test_one_more_row_moves_few(spark):
    before = sharding.balanced_shards(spark.range(3000), "id", 10)
    after = sharding.balanced_shards(spark.range(3010), "id", 10)
    moved = before.join(after.select("id", F.col("shard").alias("now")), "id").where("shard <> now").count()
    assert moved < 300
