"""Tests that shards are balanced, slots are contiguous, and linked documents are co-located."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from riskloom.llm.jobs import document_shards
from riskloom.llm.sharding import assign_shards, compute_move_quotas
from riskloom.operators.frames import create_small_dataframe
from tests.llm.corpus import write_data_dir, make_texts_df

EDGES_SCHEMA = "a bigint, b bigint"


def assert_balanced_and_contiguous(shards, n_shards: int) -> None:
    counts = np.bincount(shards.shard, minlength=n_shards)
    assert len(counts) == n_shards and np.ptp(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards.groupby("shard").slot
    )


@pytest.mark.parametrize("seed", range(5))
def test_move_quotas_respect_capacity_and_allow_symmetric_swaps(seed):
    rng = np.random.default_rng(seed)
    requests = rng.integers(0, 50, (9, 9)) * (1 - np.eye(9, dtype=int))
    capacity = rng.integers(0, 3, 9) * seed
    quotas = compute_move_quotas(requests, capacity)
    assert ((0 <= quotas) & (quotas <= requests)).all() and (
        quotas.sum(axis=0) - quotas.sum(axis=1) <= capacity
    ).all()
    assert quotas.sum() > requests.sum() / 3
    assert (
        compute_move_quotas(requests + requests.T, 0 * capacity)
        == requests + requests.T
    ).all()


def test_document_shards_colocates_duplicates_and_splits_only_oversized_groups(
    spark, tmp_path
):
    texts = [f"é {i}" for i in range(1500)] + [f"copy {i % 60}" for i in range(200)]
    texts += ["hot"] * 850 + [None, None, "", "x" * 500_000]
    shards = document_shards(
        spark, write_data_dir(tmp_path, documents=make_texts_df(spark, texts))
    ).toPandas()
    shards = shards.sort_values("doc_id").assign(text=texts)
    assert_balanced_and_contiguous(shards, 24)
    assert shards["size"].tolist() == [len((text or "").encode()) + 8 for text in texts]
    assert shards.text_crc32.tolist() == [
        zlib.crc32((text or "").encode()) for text in texts
    ]
    assert set(shards.law) == {"rows"} and shards.grown_shard.isna().all()
    shards_per_text = shards.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == ["hot"]
    assert (
        shards[shards.text == "hot"].shard.value_counts().max() > 0.7 * len(texts) / 24
    )


def test_detects_communities_when_all_documents_are_linked(spark, either_size):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(node % 4, 240, 4)) for node in range(240) for _ in range(6)
    ]
    docs_df = spark.range(240).toDF("doc_id")
    shards = (
        assign_shards(
            docs_df, create_small_dataframe(spark, edges, EDGES_SCHEMA), 4, max_passes=8
        )
        .toPandas()
        .set_index("doc_id")
    )
    assert_balanced_and_contiguous(shards, 4)
    assert np.mean([shards.shard[a] != shards.shard[b] for a, b in edges]) < 0.4


def test_handles_null_ids_duplicates_and_invalid_edges_regardless_of_partitioning(
    spark,
):
    rows = [(doc_id, "old", 0) for doc_id in (*range(20), 3, 5, None, None)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, shard string, rank int"
    )
    edges_df = create_small_dataframe(
        spark,
        [(1, 2), (2, 1), (2, 2), (2, 99), (None, 4), (5, 6), (6, 7)],
        EDGES_SCHEMA,
    )
    shards, repartitioned_shards = (
        assign_shards(df, edges_df, 3)
        .fillna({"doc_id": -1})
        .orderBy("shard", "slot")
        .toPandas()
        .set_index("doc_id")
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sorted(shards.index) == sorted([-1, -1, 3, 5, *range(20)])
    assert shards.columns.tolist() == ["rank", "shard", "slot"]
    assert_balanced_and_contiguous(shards, 3)
    assert shards.shard[1] == shards.shard[2] and shards.shard[7] == shards.shard[
        6
    ] in set(shards.shard[5])
    assert shards.equals(repartitioned_shards)


@pytest.mark.parametrize("texts", [[], ["a", "b"]])
def test_fewer_rows_than_shards_and_no_edges(spark, tmp_path, texts):
    shards_df = document_shards(
        spark, write_data_dir(tmp_path, documents=make_texts_df(spark, texts))
    )
    assert (
        sorted(shards_df.select("shard", "slot").collect())
        == [(0, 0), (1, 0)][: len(texts)]
    )
