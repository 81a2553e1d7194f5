"""Lexicon-based toxicity scoring, using Aho-Corasick matching on text normalized to undo obfuscation."""

import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import (
    MEGABYTE,
    select_id_and_text,
    configure_session,
    store,
    make_text_udf,
)
from viewledger.llm.text import decode_texts

THRESHOLD = 0.3

# Default English insults for unlabelled corpora. A trailing `*` makes the term a prefix match.
INSULTS = (
    "asshole*",
    "bastard",
    "cretin",
    "dimwit*",
    "dumbass*",
    "idiot*",
    "imbecile*",
    "moron*",
    "scumbag*",
)
# Allowlist of benign phrases that contain an otherwise abusive word.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash can",
)

# Cyrillic and Greek homoglyphs and leetspeak substitutions. "1" can mean "i" or "l", so all three map to "i".
_HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһ",
    "i": "іιı1l",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LATIN = {
    char: letter for letter, chars in _HOMOGLYPHS.items() for char in chars
}
_NUMBER = re.compile(r"[0-9](?<![\w@$].)[0-9]*+(?![\w@$])")

_SHORT_TEXT_WORDS = 100
_STEM_LENGTHS = range(4, 9)
_MIN_WORDS_PER_STEM = 3
_CHANCE = 0.002
_MIN_WEIGHT = 0.3


class _CharFoldingTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point)).casefold()
        visible = (
            _HOMOGLYPH_TO_LATIN.get(char, char)
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code_point] = "".join(
            char if unicodedata.category(char)[0] in "LMN" else " " for char in visible
        )
        return self[code_point]


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def fold(text: str) -> str:
    """Normalize text to space-separated words, folding case and homoglyphs and removing accents and invisible characters.

    Standalone numbers are not obfuscated words, so they are dropped.
    """
    return " ".join(_NUMBER.sub(" ", text).translate(_CHAR_FOLDING_TABLE).split())


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (`term*`), with an allowlist of phrases in which matches are ignored."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.5)
    )
    exceptions: Sequence[str] = EXCEPTIONS

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(self.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if normalized := fold(term):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def score(self, text: str) -> float:
        """Return a length-normalized score from 0 to 1, using the highest-weighted match that starts at each word.

        A single match may be a false positive, so the highest weight is halved. Length is measured in distinct
        words, so repeated filler does not dilute the score.
        """
        normalized = f" {fold(text)} "
        weight_by_offset: dict[int, float] = {}
        exempt_offsets: set[int] = set()
        for end, (length, weight) in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            start = end - length + 1
            if weight is None:
                exempt_offsets.update(range(start, end))
            else:
                weight_by_offset[start] = max(weight, weight_by_offset.get(start, 0.0))
        weights = [
            weight
            for start, weight in weight_by_offset.items()
            if start not in exempt_offsets
        ]
        raw_score = sum(weights) - max(weights, default=0) / 2
        return (
            1
            - math.exp(
                -raw_score / (1 + len(set(normalized.split())) / _SHORT_TEXT_WORDS)
            )
            if raw_score
            else 0.0
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add or overwrite the toxicity `score` column. Null or empty text scores 0."""
    return docs.withColumn("score", _toxicity_score(docs, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Each row is scored independently."""
    return docs.where(_toxicity_score(docs, lexicon) < threshold)


def _toxicity_score(docs: DataFrame, lexicon: Lexicon) -> Column:
    broadcast_lexicon = configure_session(docs.sparkSession).sparkContext.broadcast(
        lexicon
    )

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_lexicon.value.score, decode_texts(texts)), pa.float64()
        )

    return make_text_udf(score, "double", MEGABYTE)("text")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    sample_rows: int = 20_000,
    max_terms: int = 100_000,
) -> Lexicon:
    """Extend a lexicon with the words and stems that occur mostly in documents labelled `toxic`.

    A term's weight is the fraction of its occurrences that are toxic, corrected for chance.
    Samples at most `sample_rows` labelled ids by hash, and keeps the top `max_terms` terms by weight.
    Null labels are ignored, and conflicting labels resolve to toxic. Returns `base` unless both classes are present.
    """
    tokenized = _labelled_words(docs, labels, sample_rows)
    word_counts = dict(tokenized.groupBy("toxic").agg(F.sum(F.size("words"))).collect())
    if len(word_counts) < 2:
        return base
    toxic_prior = word_counts[True] / sum(word_counts.values())
    # The probability of a benign word occurring only in toxic documents this many times is at most _CHANCE.
    min_support = max(2, math.ceil(math.log(_CHANCE) / math.log(toxic_prior)))

    support = _count_term_contexts(tokenized.where("toxic")).where(
        F.col("support") >= min_support
    )
    terms = support.join(
        _count_term_occurrences(tokenized.where(~F.col("toxic"))), "term", "left"
    )
    precision = (F.col("support") - min_support + 1) / (
        F.col("support") + F.zeroifnull("occurrences") + 1
    )
    weight = (precision - toxic_prior) / (1 - toxic_prior)
    learned_terms = terms.select("term", weight.alias("weight")).where(
        F.col("weight") >= _MIN_WEIGHT
    )
    top_terms = learned_terms.orderBy(F.desc("weight"), "term").limit(max_terms)
    return Lexicon(dict(top_terms.collect()) | dict(base.weights), base.exceptions)


def _labelled_words(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    configure_session(docs.sparkSession)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    tokenize_udf = make_text_udf(_normalize_and_tokenize, "array<string>", MEGABYTE)
    return store(texts.select("toxic", tokenize_udf("text").alias("words"))).where(
        F.size("words") > 0
    )


def _normalize_and_tokenize(texts: pa.Array) -> pa.Array:
    return pa.array(
        [fold(text).split() for text in decode_texts(texts)], pa.list_(pa.string())
    )


def _explode_terms() -> Column:
    stems = (
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    )
    return F.explode(F.array_compact(F.array("word", *stems))).alias("term")


def _count_term_contexts(tokenized: DataFrame) -> DataFrame:
    """Count each term's distinct contexts. Near-duplicate texts share contexts, so they do not inflate the count.

    A stem is counted only if it is a prefix of at least `_MIN_WORDS_PER_STEM` distinct words.
    """
    padded = tokenized.select(
        F.concat(F.array(F.lit("")), "words", F.array(F.lit(""))).alias("words")
    )
    shifted = (F.slice("words", start, F.size("words") - 2) for start in (1, 2, 3))
    trigrams = padded.select(F.inline(F.arrays_zip(*shifted))).toDF(
        "before", "word", "after"
    )
    context_count = F.least(F.count_distinct("before"), F.count_distinct("after"))
    word_support = (
        trigrams.groupBy("word")
        .agg(context_count.alias("support"))
        .select(_explode_terms(), "support")
    )
    is_eligible = ~F.col("term").endswith("*") | (F.count("*") >= _MIN_WORDS_PER_STEM)
    return word_support.groupBy("term").agg(
        F.when(is_eligible, F.sum("support")).alias("support")
    )


def _count_term_occurrences(tokenized: DataFrame) -> DataFrame:
    counts = tokenized.select(F.explode("words").alias("word")).groupBy("word").count()
    return (
        counts.select(_explode_terms(), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("occurrences"))
    )
