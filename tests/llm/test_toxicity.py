import math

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
from viewledger.llm.queries import toxicity_scores
from viewledger.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity


# Synthetic obfuscations: leetspeak, Cyrillic and Greek homoglyphs, accents, full-width forms and a zero-width space.
@pytest.mark.parametrize(
    "word",
    [
        "IDIOT",
        "1d10t",
        "іdіоt",
        "ιdιοτ",
        "ídïòt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "idiots",
    ],
)
def test_obfuscated_words_score_same_as_original(word):
    assert Lexicon().score(f"you {word}!") == Lexicon().score("you idiot") > 0.5


def test_terms_match_whole_words_and_allowlist_only_suppresses_covered_matches():
    lexicon = Lexicon(
        {"ass": 1, "trash": 0.5, "shut up": 0.25, "tras*": 0.1}, ["trash can"]
    )
    assert lexicon.score("a class of 455 passes the trash can") == 0
    assert lexicon.score("Trash can, trash, SHUT\nup") == pytest.approx(
        1 - math.exp(-0.5 / 1.04)
    )
    assert Lexicon({}, []).score("anything") == 0


def test_score_is_normalized_by_text_length():
    assert (
        Lexicon().score("moron " + generate_text(1, 5000))
        < 0.3
        < Lexicon().score("moron " * 20 + generate_text(1, 5000))
    )


def test_lexicon_learns_terms_from_labels_but_not_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} zorkwit {generate_text(-n, 30)}" for n in range(1, 21)
    ]
    near_duplicates = [
        mutate_text(
            f"{generate_text('copy', 80)} bystander {generate_text('tail', 80)}", n, 1
        )
        for n in range(20)
    ]
    texts = (
        toxic_texts + near_duplicates + [generate_text(n, 80) for n in range(100, 400)]
    )
    label_rows = [(n, int(n < 40)) for n in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (50, None),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(documents(spark, texts, toxic="x"), labels_df)
    assert lexicon.score("what a z0rkw1t") > 0.3
    assert lexicon.score("a bystander") == 0


def test_edge_case_rows_are_scored(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "idiot", "idiot"],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
        score="old",
    )
    assert (
        sorted(row.score > 0 for row in score_toxicity(docs).collect())
        == [False] * len(EDGE_CASE_TEXTS) + [True] * 2
    )
    assert [row["score"] for row in collect_by_id(drop_toxic(docs)).values()] == [
        "old"
    ] * len(EDGE_CASE_TEXTS)


def test_empty_input_returns_default_lexicon_and_no_scores(spark):
    docs = documents(spark, [])
    assert (
        learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
        == Lexicon()
    )
    assert score_toxicity(docs).collect() == []


def test_held_out_f1_score_exceeds_threshold(spark):
    scored = collect_by_id(toxicity_scores(spark, export_folder("sf0.1")))
    labels = [
        label
        for label in read_exported_table("labels", "sf0.1")
        if scored[label["doc_id"]]["held_out"]
    ]
    outcomes = [
        (label["toxic"], scored[label["doc_id"]]["predicted"]) for label in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert 2 * tp / (2 * tp + fn + fp) > 0.95
