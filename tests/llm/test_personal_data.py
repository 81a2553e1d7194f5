"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    export_folder,
    read_exported_table,
)
from viewledger.llm.personal_data import find_personal_data, redact
from viewledger.llm.queries import personal_data_spans


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(match)[::-1])
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        "+",
        "_",
        " ",
        "😀",
        "x",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "(",
        ")",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (202) 555-0143", "10.0.0.1"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    rows = collect_by_id(find_personal_data(documents(spark, texts, spans="old")))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in rows[doc_id]["spans"]
            if span["base"]
        ]
        assert spans == reference_spans(text)


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <iban> now",
        "pay GB83 WEST 1234 5698 7654 32 now": "pay GB83 WEST 1234 5698 7654 32 now",
        "my card is 378282246310005": "my card is <card>",
        "my card is 378282246310006": "my card is 378282246310006",
        "parcel 378282246310005": "parcel 378282246310005",
        "routing 123456780, not 123456789": "routing <routing>, not 123456789",
        "😀 Call (202) 555-0143.": "😀 Call <phone>.",
        "part 202-555-0143": "part 202-555-0143",
        "SSN 123-45-6789 or 000-45-6789": "SSN <ssn> or 000-45-6789",
        "order 123-45-6789": "order 123-45-6789",
        'token = "abc123def456"': 'token = "<secret>"',
        "size=abc123def456": "size=abc123def456",
        "to me@10.0.0.1 and a@b.c": "to <email> and <email>",
        "": "",
        None: None,
    }
    rows = collect_by_id(redact(find_personal_data(documents(spark, list(cases)))))
    assert [rows[n]["text"] for n in range(len(cases))] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    docs = documents(
        spark, ["version 1.2.3.4", "see 1.2.3.4", "server 1.2.3.4"], [None, 1, 1]
    )
    assert sorted(row.spans[0].score for row in find_personal_data(docs).collect()) == [
        0.3,
        0.6,
        0.9,
    ]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "x 1.2.3.4 " * 20_000,
    ]
    rows = collect_by_id(find_personal_data(documents(spark, texts)))
    assert [len(rows[n]["spans"]) for n in range(5)] == [0, 0, 0, 1, 20_000]
    assert rows[4]["spans"][-1]["end"] == 199_999


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, capsys):
    spans_df = personal_data_spans(spark, export_folder())
    spans_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    rows = collect_by_id(spans_df)
    for doc in read_exported_table("documents"):
        row, spans = rows[doc["doc_id"]], reference_spans(doc["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
