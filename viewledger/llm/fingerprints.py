"""I-Match fingerprints: hashes of a document's terms with mid-range IDF.

A single hash changes if any of those terms does, so several random subsets of the lexicon are hashed separately,
following Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004). Large subsets match only near-duplicates; small ones also detect documents that overlap by half.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.arrays import Ragged, find_in_sorted, mix64
from viewledger.llm.corpus import MEGABYTE, let, configure_session, store, make_text_udf
from viewledger.llm.text import ALPHANUMERIC, Texts, hashed_words

# Each draw produces nested subsets of the lexicon, one per sampling rate.
_NUM_DRAWS = 10
_SAMPLING_RATES = (2 / 3, 1 / 4, 1 / 12, 1 / 36, 1 / 108, 1 / 324)
_MIN_TERMS = 5
_EMPTY_DIGEST = "0" * 8


def learn_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    max_terms: int = 4_000_000,
) -> np.ndarray:
    """Return the sorted hashes of terms that occur in at least two rows and have an IDF in [`min_idf`, `max_idf`].

    IDF is ln(rows / rows with the term). Regardless of corpus size, at most e ** `max_idf` times the mean number of
    distinct terms per document can qualify. If more than `max_terms` do, the rarest are dropped.
    """
    configure_session(docs.sparkSession)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, doc_frequencies = np.unique(
                _terms(batch["text"]).values, return_counts=True
            )
            yield pa.record_batch(
                {"term": terms.view(np.int64), "documents": doc_frequencies}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "term long, documents long"
    )
    counts = partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    idf = F.log(docs.count() / F.col("documents"))
    lexicon = store(
        counts.where((F.col("documents") > 1) & idf.between(min_idf, max_idf))
    )
    if lexicon.count() > max_terms:
        lexicon = lexicon.orderBy(F.desc("documents"), "term").limit(max_terms)
    return np.sort(lexicon.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def make_fingerprint_udf(
    spark: SparkSession, lexicon: np.ndarray
) -> Callable[[Column | str], Column]:
    """Create a UDF that computes a deterministic fingerprint for each text.

    A fingerprint is the hash for the full lexicon followed by those for its subsets, joined by dashes. A text with
    fewer than five lexicon terms falls back to all of its terms. Null and empty texts get an all-zero fingerprint.
    """
    broadcast_lexicon = configure_session(spark).sparkContext.broadcast(lexicon)
    return make_text_udf(
        lambda texts: _compute_fingerprints(broadcast_lexicon.value, texts),
        "string",
        MEGABYTE,
    )


def fingerprint_documents(
    docs: DataFrame, lexicon: np.ndarray | None = None
) -> DataFrame:
    """Add or replace the `fingerprint` column. By default, the lexicon is learned from `docs`."""
    fingerprint_udf = make_fingerprint_udf(
        docs.sparkSession, learn_lexicon(docs) if lexicon is None else lexicon
    )
    return docs.withColumn("fingerprint", fingerprint_udf("text"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching subset hashes, ignoring subsets empty in both texts, or 1 if all are empty."""

    def digests_match(left_digest: Column, right_digest: Column) -> Column:
        return F.when(
            (left_digest != _EMPTY_DIGEST) | (right_digest != _EMPTY_DIGEST),
            left_digest == right_digest,
        )

    def compute_match_ratio(matches: Column) -> Column:
        return F.when(F.size(matches) == 0, 1.0).otherwise(
            F.size(F.array_remove(matches, False)) / F.size(matches)
        )

    return let(
        F.array_compact(
            F.zip_with(F.split(left, "-"), F.split(right, "-"), digests_match)
        ),
        compute_match_ratio,
    )


def _terms(texts: Texts) -> Ragged:
    return hashed_words(texts, ALPHANUMERIC).distinct()


def _sample_subsets(terms: Ragged) -> Iterator[Ragged]:
    yield terms
    for seed in range(_NUM_DRAWS):
        subset, hashes = terms, mix64(terms.values + seed)
        for rate in _SAMPLING_RATES:
            is_sampled = hashes < int(rate * 2**64)
            subset = subset.where(is_sampled)
            hashes = hashes[is_sampled]
            yield subset


def _hash_term_sets(terms: Ragged) -> list[int]:
    term_bytes = terms.values.astype("<u8").tobytes()
    spans = pairwise((terms.offsets * 8).tolist())
    return [
        xxhash.xxh32_intdigest(term_bytes[start:end]) if start < end else 0
        for start, end in spans
    ]


def _compute_fingerprints(lexicon: np.ndarray, texts: pa.Array) -> pa.Array:
    terms = _terms(texts)
    in_lexicon = find_in_sorted(lexicon, terms.values) >= 0
    use_all_terms = np.repeat(
        terms.where(in_lexicon).lengths < _MIN_TERMS, terms.lengths
    )
    digests = np.array(
        [
            _hash_term_sets(subset)
            for subset in _sample_subsets(terms.where(in_lexicon | use_all_terms))
        ],
        ">u4",
    )
    return pa.array([row.tobytes().hex("-", 4) for row in digests.T], pa.string())
