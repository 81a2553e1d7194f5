import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    export_folder,
    read_exported_table,
    generate_text,
)
from viewledger.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from viewledger.llm.queries import benchmark_overlap


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(texts, items, ngram_size=13):
    """Yield the word count, matched word count and matching benchmark item ids for each text."""
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[i : i + ngram_size]].add(str(item_id))
    widths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            (i, i + n)
            for n in widths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        hit_positions = {i for span in spans for i in range(*span)}
        yield len(words), len(hit_positions), {
            item for start, end in spans for item in ngram_index[words[start:end]]
        }


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(window=7),
        ContaminationRule(window=7, shard_bytes=2000, block_bytes=300),
    ],
)
def test_repetitive_texts_match_brute_force(spark, rule):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("aBc", k=rng.randrange(60))) for _ in range(200)] + [
        "a " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (n % 20, ", ".join(rng.choices("abc", k=rng.randint(4, 20)))) for n in range(25)
    ]
    items += [
        (30, "a " * 30),
        (31, None),
        (32, "?!"),
        (33, "x"),
        (33, "x"),
        (None, "中文没有空格 no break"),
    ]
    rows = collect_by_id(
        find_contamination(
            documents(spark, texts, n_hit="a", matches="b"),
            make_benchmark_df(spark, items),
            rule,
        )
    )
    for doc_id, expected in enumerate(reference_overlaps(texts, items, rule.window)):
        row = rows[doc_id]
        assert (
            row["n_words"],
            row["n_hit"],
            {str(match["item_id"]) for match in row["matches"]},
        ) == expected


def test_reports_longest_match_without_crossing_document_boundaries(spark):
    item_words = [f"q{n}" for n in range(40)]
    doc_words = [
        item_words[:13] + ["x", "y"] + item_words[15:35],
        item_words[:12],
        item_words[12:24],
    ]
    docs = documents(spark, list(map(" ".join, doc_words)))
    rows = collect_by_id(
        find_contamination(docs, make_benchmark_df(spark, [(5, " ".join(item_words))]))
    )
    assert rows[0]["matches"] == [
        {"item_id": "5", "item_start": 15, "doc_start": 15, "length": 20}
    ]
    assert [rows[n]["n_hit"] for n in range(3)] == [33, 0, 0]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13)
    docs = documents(
        spark,
        [
            f"{item} {generate_text(1, 247)}",
            f"{item} {generate_text(1, 248)}",
            None,
            item,
        ],
        [1, 1, None, None],
    )
    clean_rows = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, item)])
    ).collect()
    assert {row.text for row in clean_rows} == {f"{item} {generate_text(1, 248)}", None}
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 4
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, item)])
        ).collect()
        == []
    )


def test_exported_documents_match_brute_force(spark):
    docs = read_exported_table("documents")
    rows = collect_by_id(benchmark_overlap(spark, export_folder()))
    items = [
        (item["item_id"], item["text"]) for item in read_exported_table("benchmark")
    ]
    for doc, (n_words, n_hit, matched_ids) in zip(
        docs, reference_overlaps([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected = [
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            0 < n_hit and 20 * n_hit >= n_words,
        ]
        assert list(rows[doc["doc_id"]].values())[1:6] == expected
