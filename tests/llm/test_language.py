import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    export_folder,
    read_exported_table,
    generate_text,
)
from viewledger.llm.language import identify_languages, learn_profiles
from viewledger.llm.queries import language_predictions

# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ta pa ki ti an".split(),
    "bb": "sch ung ei ber en an".split(),
    "cc": "ño ría los qué an".split(),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(n, 100, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(20)
    ]
    return learn_profiles(
        spark.createDataFrame(
            [*rows, (None, "x"), ("dd", None)], "lang string, text string"
        )
    )


def test_detects_languages_and_shares_in_multilingual_text(spark, profiles):
    def make_text(lang, size):
        return (
            generate_text(lang, size, SYLLABLES_BY_LANGUAGE[lang])
            .encode()[:size]
            .decode(errors="ignore")
            + " "
        )

    texts = [
        make_text("bb", 900),
        make_text("aa", 600) + make_text("cc", 1400),
        "".join(make_text(lang, 900) for lang in SYLLABLES_BY_LANGUAGE),
    ]
    texts.append(make_text("aa", 2000) + "schung")
    rows = collect_by_id(identify_languages(documents(spark, texts), profiles))
    shares = [
        {entry["lang"]: entry["share"] for entry in rows[n]["languages"]}
        for n in range(4)
    ]
    expected = [
        {"bb": 1},
        {"cc": 0.7, "aa": 0.3},
        dict.fromkeys(SYLLABLES_BY_LANGUAGE, 1 / 3),
        {"aa": 1},
    ]
    assert shares == [pytest.approx(mixture, abs=0.03) for mixture in expected]
    assert (rows[1]["lang_pred"], rows[1]["score"]) == (
        "cc",
        pytest.approx(0.7, abs=0.03),
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 😀"]
    docs = documents(spark, texts, [None] * len(texts), score="a", lang_pred="b")
    rows = identify_languages(docs, profiles).collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES_BY_LANGUAGE if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_empty_tables(spark, profiles):
    empty_profiles = learn_profiles(documents(spark, [], lang="aa"))
    assert (
        identify_languages(documents(spark, ["kata"]), empty_profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_held_out_accuracy_exceeds_98_percent(spark):
    rows = collect_by_id(language_predictions(spark, export_folder()))
    held_out_docs = [
        doc
        for doc in read_exported_table("documents")
        if rows[doc["doc_id"]]["held_out"]
    ]
    assert sum(
        rows[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out_docs
    ) > 0.98 * len(held_out_docs)
