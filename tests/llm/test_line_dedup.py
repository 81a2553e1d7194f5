from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    export_folder,
    read_exported_table,
    generate_text,
)
from viewledger.llm.line_dedup import delete_repeated_lines, patience_diff
from viewledger.llm.queries import deduplicated_lines


def test_patience_diff_anchors_on_unique_lines():
    assert patience_diff([9, 1, 0, 2, 0, 3], [3, 1, 0, 0, 2, 8]) == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_patience_diff_returns_common_subsequence(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(patience_diff(left, left)) == len(left)


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    a, b, c, unique_line = (generate_text(seed, 16) for seed in "abcd")
    paragraph = generate_text("paragraph", 60)
    texts = [
        [a, b, c, paragraph],
        [unique_line, a, f"  {b}\r", "new"],
        [c, a, b],
        [paragraph, "between", a, "and", b],
        [a, b, c, paragraph],
    ]
    rows = collect_by_id(
        delete_repeated_lines(documents(spark, ["\n".join(lines) for lines in texts]))
    )
    assert [rows[n]["text"].split("\n") for n in range(5)] == [
        texts[0],
        [unique_line, "new"],
        [""],
        ["between", "and"],
        [""],
    ]
    assert (rows[1]["deleted_lines"], rows[1]["earlier_doc_ids"]) == ([1, 2], [0])


def test_keeps_short_out_of_order_line(spark):
    a, b, c = (generate_text(seed, 10) for seed in "abc")
    rows = collect_by_id(
        delete_repeated_lines(
            documents(spark, [f"{a}\n{b}\n{c}", f"{c}\nown\n{a}\n{b}"])
        )
    )
    assert rows[1]["text"] == f"{c}\nown"


def test_removes_frequent_passage_but_keeps_frequent_line(spark):
    menu = generate_text("menu", 10)
    passage = "\n".join(generate_text(f"p{n}", 6) for n in range(10))
    texts = [f"{menu}\n{generate_text(n, 20)}" for n in range(80)] + [
        f"{generate_text(n, 20)}\n{passage}" for n in range(80, 400)
    ]
    rows = collect_by_id(delete_repeated_lines(documents(spark, texts)))
    assert [rows[n]["text"] for n in range(400)] == texts[:81] + [
        generate_text(n, 20) for n in range(81, 400)
    ]


def test_removes_frequent_passage_whose_lines_first_occur_in_separate_documents(spark):
    a, b, c = (generate_text(seed, 40)[:94] + "." for seed in "abc")
    texts = [
        a,
        f"{a}\n{b}",
        f"{b}\n{c}",
        *(f"own {n}\n{a}\n{b}\n{c}" for n in range(3, 80)),
    ]
    rows = collect_by_id(delete_repeated_lines(documents(spark, texts)))
    assert [rows[n]["text"] for n in range(80)] == texts[:4] + [
        f"own {n}" for n in range(4, 80)
    ]
    assert rows[79]["earlier_doc_ids"] == [3]


def test_removes_block_of_short_rare_lines_but_keeps_isolated_line(spark):
    a, b = (generate_text(seed, 20)[:29] + "." for seed in "ab")
    rows = collect_by_id(
        delete_repeated_lines(
            documents(spark, [f"{a}\n{b}", f"own\n{a}\n{b}", f"{a}\nother"])
        )
    )
    assert [rows[n]["deleted_lines"] for n in range(3)] == [[], [1, 2], []]


def test_aligns_short_documents_with_middle_of_long_document(spark):
    lines = [generate_text(n, 12) for n in range(5_000)]
    excerpts = ["\n".join(lines[start : start + 3]) for start in (1_000, 3_000)]
    rows = collect_by_id(
        delete_repeated_lines(
            documents(spark, [excerpts[0], "\n".join(lines), f"own\n{excerpts[1]}"])
        )
    )
    assert [rows[n]["deleted_lines"] for n in range(3)] == [
        [],
        [1_000, 1_001, 1_002],
        [1, 2, 3],
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "\n".join(map(str, range(30_000)))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, long_text, "no id"]
    last_id = len(EDGE_CASE_TEXTS) + 1
    docs = documents(
        spark,
        texts,
        [*range(last_id + 1), last_id, None],
        lines="a",
        earlier="b",
        row="c",
        deleted_lines="d",
    )
    rows = collect_by_id(delete_repeated_lines(docs))
    assert [rows[n]["text"] for n in sorted(rows)] == [*EDGE_CASE_TEXTS, long_text, ""]
    assert [rows[0][name] for name in ("lines", "earlier", "row", "deleted_lines")] == [
        "a",
        "b",
        "c",
        [],
    ]
    assert delete_repeated_lines(documents(spark, [])).collect() == []


def test_preserves_distinct_lines_and_deduplicates_paragraphs_across_documents(spark):
    def get_line_sets(rows):
        return [
            {line.strip(" \t\r") for line in row["text"].split("\n")} - {""}
            for row in rows
        ]

    output_line_sets = get_line_sets(
        collect_by_id(deduplicated_lines(spark, export_folder())).values()
    )
    assert set().union(*output_line_sets) == set().union(
        *get_line_sets(read_exported_table("documents"))
    )
    paragraphs = [
        line for lines in output_line_sets for line in lines if len(line) >= 200
    ]
    assert len(paragraphs) == len(set(paragraphs))
