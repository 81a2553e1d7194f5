"""Score documents by code length under a prediction by partial matching (PPM) model trained on the corpus.

The model is a trie of byte contexts, read backwards from the byte being predicted. Coding starts at the longest
context seen in training and escapes to shorter ones until the byte is found. Escape probabilities use Howard's
method D, and bytes ruled out by a longer context are excluded from the shorter ones.

The trie is distributed. Its top two levels are a fixed-size table replicated to every task, and the subtrees
below are sharded by the last two bytes of their contexts. No pruning is applied.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    deal,
    find_in_sorted,
    mix64,
    run_offsets,
    sum_by_key,
    unpack,
)
from viewledger.llm.corpus import (
    MEGABYTE,
    configure_session,
    shard_count,
    repartition_by_shard,
    sum_counters,
)
from viewledger.llm.lookups import (
    RESPONSE_SCHEMA,
    KeyTable,
    lookup_values,
    count_training_keys,
)
from viewledger.llm.text import (
    BOUNDARY,
    NON_SPACE,
    byte_grams,
    hashed_words,
    iter_batch_slices,
)

_NUM_BYTE_VALUES = 256
_NUM_BYTE_PAIRS = _NUM_BYTE_VALUES * _NUM_BYTE_VALUES
_MIN_BLOCK_BYTES = MEGABYTE
_SCORES_SCHEMA = "doc_id long, training boolean, n_symbols long, score double, n_tokens long, n_known long, log_counts double"


class _Level:
    """Trie nodes at one depth, stored as sorted arrays. Count arrays end in a zero sentinel for missing nodes."""

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, depth: int, parent: "_Level | None"
    ):
        self._mask = (1 << 8 * (depth + 1)) - 1
        self._grams, counts = sum_by_key(
            grams[counts > 0] & self._mask, counts[counts > 0]
        )
        offsets = run_offsets(self._grams >> 8)
        starts = offsets[:-1]
        self._contexts = self._grams[starts] >> 8
        self._counts = np.append(counts, 0)
        self.total = np.append(np.add.reduceat(counts, starts), 0)
        self.distinct = np.append(np.diff(offsets), 0)
        # Total parent-level count of the bytes that follow each context; the parent excludes them after an escape.
        self.in_parent = np.append(
            np.add.reduceat(parent.count(self._grams) if parent else counts, starts), 0
        )

    def node(self, grams: np.ndarray) -> np.ndarray:
        return find_in_sorted(self._contexts, (grams & self._mask) >> 8)

    def count(self, grams: np.ndarray) -> np.ndarray:
        return self._counts[find_in_sorted(self._grams, grams & self._mask)]


def _log_probabilities(
    grams: np.ndarray, counts: np.ndarray, pair_counts: np.ndarray, order: int
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context. Requires complete subtrees."""
    levels: list[_Level] = []
    for depth in range(order + 1):
        source = (
            (np.arange(_NUM_BYTE_PAIRS, dtype=np.uint64), pair_counts)
            if depth < 2
            else (grams, counts)
        )
        levels.append(_Level(*source, depth, levels[-1] if levels else None))

    probability = np.ones(len(grams))
    escaping = np.ones(len(grams), bool)
    excluded_total = excluded_bytes = np.zeros(len(grams), np.int64)
    for level in reversed(levels):
        node = level.node(grams)
        count = level.count(grams)
        total = level.total[node] - excluded_total
        distinct = level.distinct[node] - excluded_bytes
        active = escaping & (distinct > 0)
        probability[active] *= (
            np.where(count > 0, count - 0.5, distinct / 2)[active] / total[active]
        )
        escaping &= count == 0
        excluded_total = level.in_parent[node]
        excluded_bytes = level.distinct[node]
    probability[escaping] /= _NUM_BYTE_VALUES - excluded_bytes[escaping]
    return np.log10(probability)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 5,
    block_bytes: int = 12 * MEGABYTE,
) -> DataFrame:
    """Train on rows where `is_training` is true and score every row, after ASCII lowercasing.

    Returns `doc_id`, `training`, `score` (the log10 probability of the text's bytes and end marker, with contexts of
    up to `order` bytes) and `bits_per_byte`. The baseline `base_score` is the log10 probability under a unigram model
    with add-one smoothing. Its tokens are whitespace-delimited words plus an end marker: `n_tokens` counts those in
    the text, `n_known` those of them seen in training, and `train_tokens` those in all training rows.

    Null text is treated as empty. IDs only label rows, so they may be null or duplicated, and duplicate rows each
    count in training. With no training rows, the byte distribution is uniform.
    """
    if not 2 <= order <= 7:
        raise ValueError("The order must be from 2 to 7")
    spark = configure_session(docs.sparkSession)
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        is_training.eqNullSafe(True).alias("training"),
    )
    pair_counts, num_symbols = _count_pairs(input_df)
    min_shards = min(
        spark.sparkContext.defaultParallelism,
        shard_count(num_symbols, _MIN_BLOCK_BYTES),
    )
    num_shards = max(shard_count(num_symbols, block_bytes), min_shards)
    blocks = repartition_by_shard(
        input_df.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), num_shards)),
        "block",
        num_shards,
    )

    gram_table = KeyTable(
        partial(byte_grams, width=order + 1, padding=BOUNDARY), num_shards
    )
    word_table = KeyTable(
        partial(hashed_words, letters=NON_SPACE, ending=BOUNDARY), num_shards
    )
    word_requests = word_table.requests(blocks)
    word_counts = word_requests.applyInArrow(
        lambda requests: lookup_values(requests, *count_training_keys(requests)),
        RESPONSE_SCHEMA,
    )
    gram_scores = _score_ngrams(
        gram_table.requests(blocks), pair_counts, order, num_shards
    )
    responses_df = word_counts.withColumn("of_words", F.lit(True)).union(
        gram_scores.withColumn("of_words", F.lit(False))
    )

    cogrouped = blocks.groupBy("block").cogroup(
        repartition_by_shard(responses_df, "block", num_shards).groupBy("block")
    )
    scores = cogrouped.applyInArrow(
        lambda block, responses: _score_block(gram_table, word_table, block, responses),
        _SCORES_SCHEMA,
    )
    smoothed_total = F.col("corpus.tokens") + F.col("corpus.vocabulary") + 1
    return scores.withColumn("corpus", _corpus_size(word_requests)).select(
        "doc_id",
        "training",
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_symbols")).alias("bits_per_byte"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(smoothed_total)).alias(
            "base_score"
        ),
        "n_tokens",
        "n_known",
        F.col("corpus.tokens").alias("train_tokens"),
    )


def _count_pairs(df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the byte-pair counts of the training rows and the total symbol count of all rows."""

    def update_counters(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        counters[_NUM_BYTE_PAIRS] += len(batch) + (
            pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        )
        texts = batch["text"].filter(batch["training"])
        for batch_slice in iter_batch_slices(texts, MEGABYTE // 4):
            pairs = byte_grams(texts[batch_slice], 2, BOUNDARY).values
            counters[:_NUM_BYTE_PAIRS] += np.bincount(
                pairs.view(np.int64), minlength=_NUM_BYTE_PAIRS
            )

    counters = sum_counters(
        df.select("text", "training"), update_counters, _NUM_BYTE_PAIRS + 1
    )
    return counters[:_NUM_BYTE_PAIRS], int(counters[_NUM_BYTE_PAIRS])


def _score_ngrams(
    requests: GroupedData, pair_counts: np.ndarray, order: int, num_shards: int
) -> DataFrame:
    """Aggregate n-gram counts, shuffle distinct n-grams by subtree for scoring, and join the scores to the requests."""

    def partition_by_subtree(shard_requests: pa.Table) -> pa.Table:
        grams, counts = count_training_keys(shard_requests)
        return pa.table(
            deal(
                mix64(grams >> 8 & (_NUM_BYTE_PAIRS - 1)),
                num_shards,
                grams=grams,
                counts=counts,
            )
        )

    def score_subtrees(subtrees: pa.Table) -> pa.Table:
        grams = unpack(subtrees["grams"], np.uint64).values
        counts = unpack(subtrees["counts"], np.int64).values
        log_probs = _log_probabilities(grams, counts, pair_counts, order)
        return pa.table(deal(mix64(grams), num_shards, grams=grams, values=log_probs))

    def lookup_scores(shard_requests: pa.Table, scores: pa.Table) -> pa.Table:
        return lookup_values(
            shard_requests,
            unpack(scores["grams"], np.uint64).values,
            unpack(scores["values"], np.float64).values,
        )

    gram_counts = requests.applyInArrow(
        partition_by_subtree, "shard long, grams binary, counts binary"
    )
    subtrees = repartition_by_shard(gram_counts, "shard", num_shards).groupBy("shard")
    model = subtrees.applyInArrow(
        score_subtrees, "shard long, grams binary, values binary"
    )
    return requests.cogroup(
        repartition_by_shard(model, "shard", num_shards).groupBy("shard")
    ).applyInArrow(lookup_scores, RESPONSE_SCHEMA)


def _corpus_size(word_requests: GroupedData) -> Column:
    def compute_shard_size(requests: pa.Table) -> pa.Table:
        counts = count_training_keys(requests)[1]
        return pa.table(
            {"tokens": [counts.sum()], "vocabulary": [np.count_nonzero(counts)]}
        )

    sizes = word_requests.applyInArrow(
        compute_shard_size, "tokens long, vocabulary long"
    )
    return sizes.select(
        F.struct(*(F.sum(name).alias(name) for name in sizes.columns))
    ).scalar()


def _score_block(
    grams: KeyTable, words: KeyTable, block: pa.Table, responses: pa.Table
) -> pa.Table:
    gram_scores = grams.values(
        block, responses.filter(pc.invert(responses["of_words"]))
    )
    byte_stats = [(batch.lengths, batch.sums(batch.values)) for batch in gram_scores]
    word_counts = words.values(block, responses.filter(responses["of_words"]))
    word_stats = [
        (
            batch.lengths,
            batch.sums(batch.values > 0),
            batch.sums(np.log10(batch.values + 1)),
        )
        for batch in word_counts
    ]
    columns = map(np.concatenate, [*zip(*byte_stats), *zip(*word_stats)])
    names = [
        "doc_id",
        "training",
        "n_symbols",
        "score",
        "n_tokens",
        "n_known",
        "log_counts",
    ]
    return pa.table([block["doc_id"], block["training"], *columns], names)
