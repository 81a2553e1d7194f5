"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams, and each document as a sequence of short
monolingual segments. Expectation-maximisation (EM) estimates the mixture weights, and a language is selected only if
it improves the log-likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from viewledger.llm.corpus import (
    MEGABYTE,
    configure_session,
    sum_counters,
    make_text_udf,
)
from viewledger.llm.text import byte_grams, iter_batch_slices

UNDETERMINED = "und"
# Each language adds one megabyte to the broadcast model that every task holds in memory.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_SLOT_BITS = 17
_SLOTS = 1 << _SLOT_BITS
_SEGMENT_BYTES = 32
_BACKGROUND_SHARE = 0.02
_EM_ITERATIONS = 8
_SLICE_BYTES = MEGABYTE // 4
_MIXTURE_SCHEMA = (
    "struct<languages array<struct<lang string, share double>>, score double>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram `log_likelihoods[language, order, slot]` and log priors from each language's training share."""

    languages: Sequence[str]
    log_likelihoods: np.ndarray
    log_priors: np.ndarray


def learn_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train n-gram profiles on all rows with a non-null `lang` and `text`. Rows are not deduplicated."""
    configure_session(docs.sparkSession)
    training_df = docs.select("lang", "text").dropna()
    languages = sorted(
        row.lang
        for row in training_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    shape = (len(languages), len(_NGRAM_ORDERS), _SLOTS)
    if not languages:
        return LanguageProfiles([], np.zeros(shape, np.float32), np.zeros(0))

    def count_ngrams(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            tables = counters.reshape(shape)[languages.index(language)]
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
                for table, slots in zip(tables, _slots(_grams(texts[batch_slice]))):
                    table += np.bincount(slots, minlength=_SLOTS)

    counts = sum_counters(training_df, count_ngrams, int(np.prod(shape))).reshape(shape)
    totals = counts.sum(axis=2, keepdims=True)
    # Smooth towards the pooled distribution so that an n-gram unseen in training is equally likely in every language.
    background = (counts.sum(axis=0) + 1) / (totals.sum(axis=0) + _SLOTS)
    smoothed = (
        1 - _BACKGROUND_SHARE
    ) * counts / totals + _BACKGROUND_SHARE * background
    lang_totals = totals[:, 0, 0]
    return LanguageProfiles(
        languages,
        np.log(smoothed).astype(np.float32),
        np.log(lang_totals / lang_totals.sum()),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 12.0
) -> DataFrame:
    """Add `languages`, `lang_pred` and `score` to every row, replacing any existing columns with those names.

    `languages` lists the detected languages and their shares, sorted by descending share and then by name;
    `lang_pred` is the first. `score` is its share times the confidence in the detected set. `penalty` is the
    log-likelihood gain required for each additional language. If the text is null or has no letters, or the
    profiles are empty, the columns default to an empty array, `und` and 0.
    """
    profiles_bc = configure_session(docs.sparkSession).sparkContext.broadcast(profiles)
    predict_udf = make_text_udf(
        lambda texts: _predict_mixtures(profiles_bc.value, texts, penalty),
        _MIXTURE_SCHEMA,
        _SLICE_BYTES,
    )
    prediction = (
        predict_udf("text") if profiles.languages else F.lit(None).cast(_MIXTURE_SCHEMA)
    )
    mixture = F.when(F.col("text").rlike(r"\pL"), prediction)
    return docs.withColumns(
        {
            "languages": F.coalesce(mixture["languages"], F.array()),
            "lang_pred": F.coalesce(
                mixture["languages"][0]["lang"], F.lit(UNDETERMINED)
            ),
            "score": F.coalesce(mixture["score"], F.lit(0.0)),
        }
    )


def _grams(texts: pa.Array) -> Ragged:
    return byte_grams(texts, max(_NGRAM_ORDERS), b" ")


def _slots(ngrams: Ragged) -> Iterator[np.ndarray]:
    for order in _NGRAM_ORDERS:
        slots = ngrams.values & ((1 << 8 * order) - 1)
        slots *= 0x9E3779B97F4A7C15
        slots >>= 64 - _SLOT_BITS
        yield slots.view(np.int64)


def _segment_log_likelihoods(
    profiles: LanguageProfiles, texts: pa.Array
) -> tuple[Ragged, np.ndarray]:
    """Return each text's segment start offsets and the log-likelihoods, indexed by `[language, segment]`."""
    ngrams = _grams(texts)
    counts = np.maximum(ngrams.lengths // _SEGMENT_BYTES, 1)
    starts = (
        np.repeat(ngrams.offsets[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * _SEGMENT_BYTES
    )
    log_likelihoods = np.zeros((len(profiles.languages), len(starts)))
    for order_idx, slots in enumerate(_slots(ngrams)):
        for lang_idx, tables in enumerate(profiles.log_likelihoods):
            log_likelihoods[lang_idx] += np.add.reduceat(
                tables[order_idx].take(slots), starts
            )
    # Divide by the number of n-grams that contain each byte to avoid overcounting.
    return Ragged(starts, lengths_to_offsets(counts)), log_likelihoods / sum(
        _NGRAM_ORDERS
    )


def _fit_mixture(
    segments: Ragged, likelihoods: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM under the `allowed[language, text]` mask and return each text's language shares and log-likelihood."""
    lengths = segments.lengths
    shares = allowed / allowed.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        joint = likelihoods * np.repeat(shares, lengths, axis=1)
        shares = segments.sums(joint / joint.sum(axis=0)) / lengths
    return shares, segments.sums(
        np.log((likelihoods * np.repeat(shares, lengths, axis=1)).sum(axis=0))
    )


def _select_languages(
    segments: Ragged,
    log_likelihoods: np.ndarray,
    initial_lang: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the shares of each text's best language set by penalised likelihood, starting from `initial_lang`."""
    num_languages = len(log_likelihoods)
    text_indices = np.arange(len(segments))
    log_likelihoods = log_likelihoods - log_likelihoods.max(axis=0)
    likelihoods = np.exp(log_likelihoods) + np.finfo(float).tiny
    lang_penalty = penalty + np.log(segments.lengths) / 2
    best_shares = np.eye(num_languages)[:, initial_lang]
    best_scores = segments.sums(log_likelihoods)[initial_lang, text_indices]

    unconstrained_shares, upper_bound = _fit_mixture(
        segments, likelihoods, np.ones_like(best_shares)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    for size in range(2, num_languages + 1):
        # The fit over all languages is an upper bound for any subset, which prunes most texts immediately.
        is_candidate = upper_bound - (size - 1) * lang_penalty > best_scores
        if not is_candidate.any():
            break
        segment_mask = np.repeat(is_candidate, segments.lengths)
        subset = Ragged(
            segments.values[segment_mask],
            lengths_to_offsets(segments.lengths[is_candidate]),
        )
        shares, scores = _fit_mixture(
            subset, likelihoods[:, segment_mask], ranks[:, is_candidate] < size
        )
        penalised_scores = scores - (size - 1) * lang_penalty[is_candidate]
        is_better = penalised_scores > best_scores[is_candidate]
        improved_idx = text_indices[is_candidate][is_better]
        best_shares[:, improved_idx], best_scores[improved_idx] = (
            shares[:, is_better],
            penalised_scores[is_better],
        )
    return best_shares


def _predict_mixtures(
    profiles: LanguageProfiles, texts: pa.Array, penalty: float
) -> pa.Array:
    segments, log_likelihoods = _segment_log_likelihoods(profiles, texts)
    log_joint = segments.sums(log_likelihoods) + profiles.log_priors[:, None]
    shares = _select_languages(
        segments, log_likelihoods, log_joint.argmax(axis=0), penalty
    )
    posterior = np.exp(log_joint - log_joint.max(axis=0))
    confidence = (posterior * (shares > 0)).sum(axis=0) / posterior.sum(axis=0)

    text_idx, lang_idx = np.nonzero(shares.T)
    lang_idx = lang_idx[np.lexsort((-shares[lang_idx, text_idx], text_idx))]
    entries = pa.StructArray.from_arrays(
        [pa.array(profiles.languages).take(lang_idx), shares[lang_idx, text_idx]],
        ["lang", "share"],
    )
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx)).astype(np.int32), entries
    )
    return pa.StructArray.from_arrays(
        [lists, np.minimum(shares.max(axis=0) * confidence, 1)], ["languages", "score"]
    )
