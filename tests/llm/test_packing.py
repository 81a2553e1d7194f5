import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from viewledger.llm import packing
from viewledger.llm.arrays import Ragged, lengths_to_offsets, pack
from viewledger.llm.packing import assemble_sequences, pack_documents
from viewledger.llm.queries import VOCABULARY
from viewledger.llm.text import hash_rows
from viewledger.llm.tokens import Encoder, Words, get_tokenizer_path


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(VOCABULARY), 2)


def joined(pieces, key, position):
    """Concatenate token IDs per document or sequence, asserting that the pieces are contiguous."""
    ids_by_key = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position]):
        assert (piece[position], piece.length) == (
            len(ids_by_key[piece[key]]),
            len(piece.ids) // 4,
        )
        ids_by_key[piece[key]] += np.frombuffer(piece.ids, "<u4").tolist()
    return ids_by_key


def test_packs_each_token_once_with_at_most_one_short_sequence_per_shard(
    spark, encoder
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 90, n) for n in range(150))]
    docs = documents(
        spark,
        [*texts, "x", "no id"],
        [*range(len(texts)), 3, None],
        shard="a",
        length="b",
    )
    pieces = pack_documents(
        docs, encoder, sequence_tokens=256, shard_bytes=150_000
    ).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    expected = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for n, text in enumerate(texts)
    }
    assert joined(pieces, "doc_id", "start") == expected
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)
    lengths = list(map(len, joined(pieces, "sequence_id", "offset").values()))
    assert max(lengths) == 256
    assert sum(length < 256 for length in lengths) <= 4


def test_adjacent_pieces_share_topic_regardless_of_row_order(spark, encoder):
    topics = [generate_text(f"subject{n}", 30).split() for n in range(8)]
    texts = [" ".join(topics[n % 8][n % 7 :: 2]) + " the of and" for n in range(240)]
    docs = documents(spark, texts)
    pieces = sorted(
        pack_documents(docs, encoder, 256).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    assert (
        mean(left.doc_id % 8 == right.doc_id % 8 for left, right in pairwise(pieces))
        > 0.9
    )
    assert sorted(
        pack_documents(docs.repartition(5), encoder, 256).collect()
    ) == sorted(pieces)


def test_sharding_colocates_related_documents_and_splits_skewed_topic(spark, encoder):
    texts = [f"subject{n % 100} the subject{n % 100} own{n}" for n in range(400)] + [
        "hot copy, hot copy"
    ] * 1600
    pieces = pack_documents(
        documents(spark, texts), encoder, 64, shard_bytes=60_000
    ).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert all(shard_by_doc[n] == shard_by_doc[n % 100] for n in range(400))
    assert max(Counter(shard_by_doc.values()).values()) < 400


def test_seed_finds_nearest_neighbour_with_many_shards(spark, encoder):
    texts = [f"first{n % 150} second{n % 150} own{n}" for n in range(300)]
    pieces = pack_documents(
        documents(spark, texts).repartition(5), encoder, shard_bytes=4_000
    ).collect()
    sequence_by_doc = {piece.doc_id: piece.sequence_id for piece in pieces}
    assert len({sequence_id >> 32 for sequence_id in sequence_by_doc.values()}) > 15
    assert all(sequence_by_doc[n] == sequence_by_doc[n + 150] for n in range(150))


def test_seed_falls_back_to_lower_weight_terms(spark, encoder):
    top_terms, other_terms = (
        " ".join(f"{word}{n}" for n in range(count))
        for word, count in (("heavy", 32), ("other", 200))
    )
    # The first two documents are paired, leaving no match for the third document's 32 highest-weight terms.
    texts = [f"{other_terms} {top_terms}"] * 2 + [f"{top_terms} " * 8 + "light"]
    texts += [generate_text("unrelated", 80, ["xi", "yo", "zu", "qe"])] * 2 + [
        f"light {generate_text('related', 80)}"
    ] * 2
    pieces = sorted(
        pack_documents(documents(spark, texts), encoder).collect(),
        key=lambda piece: piece.offset,
    )
    assert [piece.doc_id for piece in pieces] == [0, 1, 2, 5, 6, 3, 4]


@pytest.mark.parametrize("count, padding", [(3, 5), (4, 0), (8, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, encoder, count, padding
):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [""] * count), encoder, 8), 9, 8
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [2] * count + [9] * padding
    assert sequence.doc_ids == sequence.offsets == list(range(count))


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []


@pytest.mark.parametrize("count, index_entries", [(3_000, 500), (80_000, 10**9)])
def test_batch_search_matches_brute_force(monkeypatch, count, index_entries):
    monkeypatch.setattr(packing, "_INDEX_ENTRIES", index_entries)
    rng = np.random.default_rng(1)
    has_term = rng.random((count, 40)) < 0.75 ** np.arange(40)
    weights = rng.choice(np.uint16([1, 9, 40_000]), (count, 40)) * has_term
    docs, terms = np.nonzero(weights)
    offsets = np.searchsorted(docs, np.arange(count + 1))
    columns = {
        "terms": pack(terms.astype(np.int32), offsets),
        "weights": pack(weights[docs, terms], offsets),
    }
    batches = pa.table({"doc_id": np.arange(count), **columns}).to_batches(count // 4)
    unused = rng.random(count) < 0.9
    query_terms = [rng.choice(45, n % 6, replace=False) for n in range(120)]
    queries = Ragged(
        np.concatenate(query_terms), lengths_to_offsets(list(map(len, query_terms)))
    )

    results = packing._search_indexes(
        packing._build_indexes(batches, np.arange(count), unused), queries, 10
    )
    for query, hits in zip(query_terms, results, strict=True):
        scores = weights[:, query[query < 40]].sum(axis=1, dtype=np.int64) * unused
        expected = [
            (scores[doc], doc)
            for doc in np.argsort(-scores, kind="stable")[:10]
            if scores[doc]
        ]
        assert list(zip(hits >> 32, ~hits & 0xFFFFFFFF)) == expected


def test_search_emits_one_row_per_seed_per_core_regardless_of_file_count(
    spark, encoder, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    repartition = dataframe_cls.repartition
    row_counts = []

    def repartition_spy(df, *keys):
        if keys == ("seed",):
            row_counts.append(df.count())
        return repartition(df, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "20")
    pack_documents(documents(session, ["one copy"] * 100).repartition(20), encoder)
    assert row_counts == [100 * spark.sparkContext.defaultParallelism]


def test_search_peak_memory_is_bounded_by_one_index(monkeypatch):
    entries, count, width = 1_000_000, 30_000, 100
    monkeypatch.setattr(packing, "_INDEX_ENTRIES", entries)
    terms = np.arange(count * width, dtype=np.int32) % 5_000
    offsets = np.arange(count + 1) * width
    columns = {
        "terms": pack(terms, offsets),
        "weights": pack(np.ones(len(terms), np.uint16), offsets),
    }
    batches = pa.table({"doc_id": np.arange(count), **columns}).to_batches(500)
    indexes = packing._build_indexes(batches, np.arange(count), np.ones(count, bool))
    tracemalloc.start()
    try:
        (hits,) = packing._search_indexes(
            indexes, Ragged(np.array([0]), np.array([0, 1])), 3
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (~hits & 0xFFFFFFFF).tolist() == [0, 50, 100]
    assert peak < 18 * entries


def test_pieces_use_stored_token_ids_without_rescanning_input(spark, encoder):
    reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    docs = documents(spark, [generate_text(n, 20) for n in range(30)])
    pieces = pack_documents(docs.mapInArrow(count_reads, docs.schema), encoder)
    reads.value = 0
    assert {piece.doc_id for piece in pieces.collect()} == set(range(30))
    assert reads.value == 0


def test_filtering_to_unused_profiles_does_not_change_output(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "_LEAST_HITS", 80 * packing._INITIAL_SEARCH_DEPTH)
    docs = documents(spark, [f"pair{n // 2} own{n}" for n in range(100)])
    expected = sorted(pack_documents(docs, encoder, 64).collect())
    get_unused_profiles = packing._unused_profiles
    results = []
    monkeypatch.setattr(packing, "_LEAST_SET_APART", 0)
    monkeypatch.setattr(
        packing,
        "_unused_profiles",
        lambda *args: results.append(get_unused_profiles(*args)) or results[-1],
    )
    assert sorted(pack_documents(docs, encoder, 64).collect()) == expected
    assert len(results) == 1


def test_each_text_is_read_once(spark, encoder):
    reads = spark.sparkContext.accumulator(0)
    count_reads = F.arrow_udf(lambda texts: reads.add(len(texts)) or texts, "string")
    docs = documents(spark, [generate_text(n, 20) for n in range(30)]).withColumn(
        "text", count_reads("text")
    )
    assert {piece.doc_id for piece in pack_documents(docs, encoder).collect()} == set(
        range(30)
    )
    assert reads.value == 30


@pytest.mark.parametrize(
    "texts", [["", "?!"], [*EDGE_CASE_TEXTS, *[""] * 9, "a-b.A a_1 b", "b", "b", ""]]
)
def test_term_counts_decode_to_per_document_term_frequencies(texts):
    term_counts = packing._count_terms(
        np.arange(len(texts)) - 3, Words(pa.array(texts))
    )
    (counts,) = term_counts["counts"].to_pylist()
    hashes = pa.array([[shard["terms"] for shard in counts]], pa.list_(pa.binary()))
    doc_ids, terms, term_indices, term_freqs = packing._decode_term_counts(
        *term_counts.append_column("terms", hashes).to_batches()
    )

    words = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    expected = [
        Counter(hash_rows(pa.array(row, pa.binary())).view(np.int64)) for row in words
    ]
    assert doc_ids.tolist() == list(range(-3, len(texts) - 3))
    assert [
        dict(zip(terms[indices], freqs))
        for indices, freqs in zip(
            term_indices, Ragged(term_freqs, term_indices.offsets)
        )
    ] == expected
    doc_freqs = np.frombuffer(
        b"".join(shard["documents"] for shard in counts), np.uint32
    )
    assert dict(zip(terms, doc_freqs)) == Counter(
        term for row in expected for term in row
    )


def test_only_latest_profile_checkpoint_is_retained(spark, encoder, monkeypatch):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    search = packing._search
    listings = []
    monkeypatch.setattr(packing, "_LEAST_HITS", 80 * packing._INITIAL_SEARCH_DEPTH)
    monkeypatch.setattr(packing, "_LEAST_SET_APART", 0)
    monkeypatch.setattr(
        packing,
        "_search",
        lambda *args: listings.append([*root.glob("profiles-*")]) or search(*args),
    )
    pack_documents(
        documents(spark, [f"pair{n // 2} own{n}" for n in range(100)]), encoder, 64
    )
    (first,), (second,) = listings
    assert first != second and not second.exists()
