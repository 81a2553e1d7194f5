import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    export_folder,
    read_exported_table,
    generate_text,
)
from viewledger.llm import jaccard
from viewledger.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from viewledger.llm.parity_sketches import JaccardSimilarity
from viewledger.llm.queries import near_duplicate_components


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )


def reference_groups(texts: dict, similarity=JaccardSimilarity()):
    sets = {doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if labels[left] != labels[right] and meets_jaccard_threshold(
            sets[left], sets[right], similarity.percent
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {
        key: {"doc_id": key, "n_shingles": len(sets[key]), "component_id": labels[key]}
        for key in sets
    }


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_sketches_of_similar_sets_share_required_signatures_and_bound_symmetric_difference(
    percent,
):
    rng = random.Random(percent)
    similarity = JaccardSimilarity(1, percent)
    spans = {
        (rng.randrange(6), rng.choice([rng.randint(1, 12), rng.randint(20, 140)]))
        for _ in range(250)
    }
    texts = [
        " ".join(map(str, range(start, start + size))) for start, size in spans
    ] * 2
    sets = [shingles(text, 1) for text in texts]
    sketches = {}
    for batch in similarity.sketches(similarity.shingles(pa.array(texts))):
        sketches.update(
            zip(
                zip(batch.rows, batch.bands),
                zip(map(set, batch.signatures), batch.needed, batch.bits),
            )
        )
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(sets[pair[0]], sets[pair[1]], percent)
    ]
    assert len(similar_pairs) > 100
    for left, right in similar_pairs:
        band = min(len(sets[left]), len(sets[right])).bit_length() - 1
        (left_sigs, left_required, left_bits), (
            right_sigs,
            right_required,
            right_bits,
        ) = (sketches[left, band], sketches[right, band])
        assert (
            len(left_sigs & right_sigs)
            >= max(left_required, right_required)
            >= min(left_required, right_required)
            >= 1
        )
        assert np.bitwise_count(left_bits ^ right_bits).sum() <= len(
            sets[left] ^ sets[right]
        )


def test_groups_near_threshold_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        mutate_text(generate_text(n % 3, 60 + 35 * (n % 3)), n, rng.randint(0, 4))
        for n in range(240)
    ]
    passage = generate_text("passage", 90).split()
    texts += [
        " ".join([*passage, generate_text(n, rng.randint(5, 60))])
        for n in range(10, 70)
    ]
    chain_words = generate_text("chain", 600).split()
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in (*range(0, 200, 10), *range(201, 400, 10))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b\n",
        "a b c",
        mutate_text(EDGE_CASE_TEXTS[-1], 1, 1000),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts, digest="a", passed="b"), tile_side=8
    )
    assert collect_by_id(groups_df) == reference_groups(dict(enumerate(texts)))


def test_dense_small_sets_match_brute_force(spark):
    rng = random.Random(2)
    similarity = JaccardSimilarity(1, 60)
    texts = [
        " ".join(map(str, rng.sample(range(22), rng.randint(1, 9)))) for _ in range(300)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), similarity, tile_side=4)
    assert collect_by_id(groups_df) == reference_groups(
        dict(enumerate(texts)), similarity
    )


def test_keeps_one_document_per_group(spark):
    text = generate_text(1, 200)
    docs = documents(
        spark,
        [text, text, mutate_text(text, 1, 1), text, "", "", None],
        [7, 7, 3, None, 8, 9, 10],
        row="x",
    )
    assert sorted(
        (row.doc_id, row.row) for row in drop_near_duplicates(docs).collect()
    ) == [(doc_id, "x") for doc_id in (3, 8, 9, 10)]
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_exported_documents_match_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_exported_table("documents", "sf0.001")
    }
    assert collect_by_id(
        near_duplicate_components(spark, export_folder("sf0.001"))
    ) == reference_groups(texts)


def test_multiple_shards_share_an_intermediate_file(spark, monkeypatch):
    texts = [mutate_text(generate_text(n % 40, 80), n, n % 2) for n in range(120)]
    original_store, stored_dfs = jaccard.store, []
    monkeypatch.setattr(jaccard, "_SHARD_BYTES", sum(map(len, texts)) // 30)
    monkeypatch.setattr(
        jaccard,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    assert collect_by_id(
        near_duplicate_groups(documents(spark, texts))
    ) == reference_groups(dict(enumerate(texts)))
    assert (
        max(len(df.inputFiles()) for df in stored_dfs)
        <= spark.sparkContext.defaultParallelism
    )
