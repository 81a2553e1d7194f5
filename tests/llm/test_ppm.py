import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    export_folder,
    read_exported_table,
    generate_text,
)
from viewledger.llm.ppm import score_documents
from viewledger.llm.queries import compression_scores


class ReferencePPM:
    """Reference PPM model that scores one byte at a time using an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, byte), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][byte] += count

    def steps(self, text):
        data = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return probability * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                probability *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*step))
            for step, n in Counter(self.steps(text)).items()
        )


def test_reference_probabilities_sum_to_one():
    model = ReferencePPM(["abracadabra", "cadabra"], 3)
    for context in (b"bra", b"xra", b"xyz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, block_bytes", [(2, 1 << 24), (4, 100_000), (5, 150_000), (7, 200_000)]
)
def test_scores_match_reference_regardless_of_sharding(spark, order, block_bytes):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 25, 40) for n in range(40))]
    docs = documents(spark, texts, block="a", training="b", score="c")
    rows = collect_by_id(
        score_documents(docs, F.col("doc_id") % 3 != 2, order, block_bytes)
    )
    model = ReferencePPM([text for n, text in enumerate(texts) if n % 3 != 2], order)
    assert [rows[n]["score"] for n in range(len(texts))] == pytest.approx(
        list(map(model.score, texts))
    )


def test_byte_distribution_is_uniform_without_training_rows(spark):
    rows = score_documents(
        documents(spark, ["ab c"] * 3, [1, 1, None]), F.lit(None).cast("boolean")
    ).collect()
    assert [
        (row.bits_per_byte, row.n_tokens, row.n_known, row.train_tokens) for row in rows
    ] == [(pytest.approx(8), 3, 0, 0)] * 3
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_unigram_baseline_matches_reference_counts(spark):
    texts = {
        row["doc_id"]: row["text"].encode().lower()
        for row in read_exported_table("documents")
    }
    tokens = {
        doc_id: [*re.findall(rb"[^ \t-\r]+", text), None]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not held_out[doc_id]
        for token in doc_tokens
    )
    total = counts.total()
    rows = collect_by_id(compression_scores(spark, export_folder()))
    assert rows.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        row, n_known = rows[doc_id], sum(token in counts for token in doc_tokens)
        assert (row["held_out"], row["n_tokens"], row["n_known"]) == (
            held_out[doc_id],
            len(doc_tokens),
            n_known,
        )
        assert row["train_tokens"] == total
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(base_score)


def test_ppm_outperforms_unigram_baseline_on_held_out_text(spark):
    held_out_df = compression_scores(spark, export_folder("sf0.1")).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score
