"""Build training sequences from raw documents, removing toxic text, repeated lines, near duplicates and benchmark text.

The input directory contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage is materialized in
the session's shared directory before the next stage reads it. Null and empty texts pass every filter and are packed
as empty documents. From the second stage on, rows with a null id are dropped and the rest are deduplicated by id,
keeping the text that sorts last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.corpus import store
from viewledger.llm.decontamination import drop_contaminated
from viewledger.llm.jaccard import drop_near_duplicates
from viewledger.llm.line_dedup import delete_repeated_lines
from viewledger.llm.queries import (
    train_toxicity_lexicon,
    build_packed_segments,
    read_table,
)
from viewledger.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate blocks of lines and update `n_chars`. Documents left blank by the removal are dropped."""
    # Nest the other columns in a struct so the operator's output columns cannot overwrite them.
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated_df = delete_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    is_changed = F.size("deleted_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduplicated_df.where(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return build_packed_segments(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument(
        "output", help="a new folder for the pieces of the training sequences"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
