"""Corpus queries over a folder containing the `documents`, `labels` and `benchmark` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import language, toxicity
from viewledger.llm.corpus import held_out
from viewledger.llm.decontamination import find_contamination
from viewledger.llm.jaccard import near_duplicate_groups
from viewledger.llm.line_dedup import delete_repeated_lines
from viewledger.llm.packing import pack_documents
from viewledger.llm.personal_data import RECOGNIZERS, find_personal_data
from viewledger.llm.ppm import score_documents
from viewledger.llm.token_files import read_token_files, write_token_files
from viewledger.llm.tokens import Encoder, get_tokenizer_path
from viewledger.storage import create_temp_folder

VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_END_ID = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """Train the toxicity lexicon on the labels outside the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~held_out(CLASSIFIER_FOLDS))
    return toxicity.learn_lexicon(read_table(spark, folder, "documents"), labels)


def build_packed_segments(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token IDs and their checksum."""
    segments = pack_documents(
        docs, Encoder(get_tokenizer_path(VOCABULARY), SEQUENCE_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was held out from training."""
    scores = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_lexicon(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove text blocks that occur in earlier documents, reporting the deletions and where each is retained."""
    deduplicated = delete_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_deleted", F.size("deleted_lines").cast("long"))


def compression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under byte PPM and word unigram models trained on six of seven folds."""
    scores = score_documents(
        read_table(spark, folder, "documents"), ~held_out(LANGUAGE_MODEL_FOLDS)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, kept until the application exits, and read back each document's offset and checksum."""
    output_path = f"{create_temp_folder(spark, 'tokens')}/corpus"
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        Encoder(get_tokenizer_path(VOCABULARY), FILE_END_ID),
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the base kinds."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language mix, using profiles trained outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.where(~held_out(CLASSIFIER_FOLDS)))
    )
    return predictions.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, the matched items, and the longest match per item."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_packed_segments(read_table(spark, folder, "documents")).drop("ids")
