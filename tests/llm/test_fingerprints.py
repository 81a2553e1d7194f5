import math
from statistics import mean

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    generate_text,
)
from viewledger.llm.fingerprints import (
    fingerprint_documents,
    make_fingerprint_udf,
    learn_lexicon,
    fingerprint_similarity,
)
from viewledger.llm.text import ALPHANUMERIC, hashed_words


def sorted_word_hashes(text):
    return sorted(hashed_words(pa.array([text]), ALPHANUMERIC).values.tolist())


def test_lexicon_contains_terms_within_idf_range(spark):
    docs = documents(
        spark,
        [
            f"the own{n} " + "five " * (n < 5) + "three three " * (n < 3)
            for n in range(100)
        ],
    )
    assert learn_lexicon(docs).tolist() == sorted_word_hashes("five three")
    assert learn_lexicon(docs, max_idf=math.log(25)).tolist() == sorted_word_hashes(
        "five"
    )
    assert learn_lexicon(docs, max_terms=1).tolist() == sorted_word_hashes("five")


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(spark):
    shared_terms = "alpha beta gamma delta epsilon"
    texts = [
        f"the {shared_terms} typo",
        "Epsilon, delta gamma BETA alpha alpha",
        f"{shared_terms} zeta",
        "zeta",
        *["the"] * 60,
    ]
    rows = collect_by_id(fingerprint_documents(documents(spark, texts)))
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]


def test_similarity_decreases_as_more_text_changes(spark):
    texts = [generate_text(n, 500) for n in range(200)]
    fingerprint_udf = make_fingerprint_udf(
        spark, learn_lexicon(documents(spark, texts))
    )
    variants = [
        (text, mutate_text(text, 1, 3), text[:1500] + other[:1500], other)
        for text, other in zip(texts, texts[1:])
    ]
    df = spark.createDataFrame(
        variants, "same string, near string, half string, other string"
    )
    scores = df.select(
        *(
            fingerprint_similarity(fingerprint_udf("same"), fingerprint_udf(name))
            for name in df.columns
        )
    ).collect()
    same_score, near_score, half_score, other_score = map(mean, zip(*scores))
    assert same_score == 1
    assert near_score > 0.6 > half_score > 5 * other_score


def test_fingerprints_every_edge_case_row(spark):
    docs = fingerprint_documents(
        documents(
            spark,
            EDGE_CASE_TEXTS * 2,
            [None] * 2 * len(EDGE_CASE_TEXTS),
            fingerprint="old",
        )
    )
    rows = docs.select(
        "text",
        "fingerprint",
        fingerprint_similarity("fingerprint", F.col("fingerprint")).alias("own"),
    ).collect()
    assert [row.own for row in rows] == [1.0] * 2 * len(EDGE_CASE_TEXTS)
    assert len(set(rows)) == len(EDGE_CASE_TEXTS)
    assert len({row.fingerprint for row in rows}) == len(EDGE_CASE_TEXTS) - 2
    assert fingerprint_documents(documents(spark, [])).collect() == []
