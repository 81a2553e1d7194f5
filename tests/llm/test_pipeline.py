import corpus_pipeline
from tests.llm.corpora import mutate_text, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"


def write_tables(spark, folder, texts, benchmark_items):
    rows = [
        (doc_id, text, None, "web", len(text or ""), "a", "b") for doc_id, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    question = generate_text(3, 30)
    texts = [
        (1, original),
        (2, "you idiot"),
        (3, original),
        (4, f"{generate_text(4, 50)}\n{passage}"),
        (5, f"{passage}\n{generate_text(5, 50)}"),
        (6, mutate_text(original, 1, 2)),
        (7, f"{generate_text(7, 50)} {question}"),
        (8, None),
        (9, ""),
        (9, ""),
        (None, "no id"),
    ]
    write_tables(spark, tmp_path, texts, [(1, question)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    schema, dropped_ids = docs.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == schema
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [{2}, {3, None}, {6}, {7}]
    assert tuple(docs.where("doc_id = 5").first()) == (
        5,
        generate_text(5, 50),
        None,
        "web",
        len(generate_text(5, 50)),
        "a",
        "b",
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(piece.doc_id for piece in pieces) == [1, 4, 5, 8, 9]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
