"""Pack related documents into training sequences using lexical retrieval.

Each sequence starts with a seed document and is filled with its top unused BM25 neighbors from the whole corpus,
following Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023). Seeds are
searched in batches: every query runs against every partition, so the cost is O(seeds * documents). The driver keeps a
few values per document and assigns the merged hits to sequences. Each text is read once to extract both its terms and
its token IDs. The token IDs are shuffled into shards at the end, in retrieval order.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    Ragged,
    deal,
    find_in_sorted,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    sum_by_key,
    unpack,
)
from viewledger.llm.corpus import (
    MEGABYTE,
    select_id_and_text,
    deduplicate_by_id,
    configure_session,
    shard_count,
    repartition_by_shard,
    store,
)
from viewledger.llm.text import ALPHANUMERIC, dictionary_encode_rows, hashed_words
from viewledger.llm.tokens import Encoder, Words
from viewledger.storage import Folder, materialize, scratch_scope, get_checkpoint_root

SEQUENCE_TOKENS = 4096

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Below this fraction of the top score, splitting a relevant neighbor is better than adding a weak one that fits.
_NEARLY = 0.5
_ROW_OVERHEAD_BYTES = 256
# Weights are quantized to integers so that scores do not depend on how the documents are partitioned.
_WEIGHT_UNITS = 1024
# A posting is one integer: the document's position in the index (high 16 bits) and its weight (low 16 bits).
_LOW_16_BITS_MASK = 0xFFFF
_INDEX_ENTRIES = 6_000_000
_ROWS_PER_STEP = 8192
_DENSE_SHARE = 1 / 24
_MIN_DENSE_POSTINGS = 256
# Up to this many postings, traversing them is faster than scanning every document's score.
_FEW_POSTINGS = 1500
_POSTINGS_PER_CHUNK, _CHUNKS_PER_STEP = 4, 8192
_SCORES_PER_STEP = 1 << 19
# Score buffers that are scanned in full should fit in the CPU cache.
_SCANNED_SCORES = 1 << 17
# A hit is one integer: the score (high 32 bits) and the complemented document index (low 32 bits). Larger is better.
_LOW_32_BITS_MASK = 0xFFFFFFFF
# Each search scans all profiles, so larger corpora use more seeds per batch.
_HITS_PER_DOCUMENT = 12
_LEAST_HITS, _MOST_HITS = 1 << 20, 1 << 23
_INITIAL_SEARCH_DEPTH = 96
_SHARD_OVERRUN = 1.25
_SHARDS_PER_TASK = 8
_ROWS_PER_BATCH = 512
_TERM_SHARDS = 256
_RESULTS_PER_MERGE = 8
# Compact the stored profiles once at most this fraction is still unused, unless the stored set is already small.
_LEFT_SHARE, _LEAST_SET_APART = 1 / 4, 50_000
_TERM_COUNT_BYTES_PER_TASK = 64 * MEGABYTE
_ROW_GROUP_BYTES = 8 * MEGABYTE
# Each row holds either a document or, if doc_id is null, the term counts for a batch of documents.
_ENCODED_SCHEMA = (
    "doc_id long, tokens int, bytes int, ids binary, doc_ids binary, words long, steps binary, long_steps binary, "
    "counts array<struct<shard long, terms binary, documents binary>>"
)
_PROFILES_SCHEMA = "doc_id long, terms binary, weights binary"
_HITS_SCHEMA = "seed long, hits binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class _CorpusStatistics:
    """Corpus-wide BM25 statistics. `terms` holds the sorted 64-bit hashes of words found in multiple documents."""

    terms: np.ndarray
    frequencies: np.ndarray
    documents: int
    mean_words: float

    @cached_property
    def idf(self) -> np.ndarray:
        return np.log((self.documents + 1) / (self.frequencies + 0.5))


class _InvertedIndex:
    """Inverted index over a subset of documents. Each entry packs a term ID (high bits) and a posting (low bits).

    Frequent terms are stored as dense weight vectors, which are faster to sum. Other terms have posting lists that
    are read in fixed-size chunks, with the last chunk padded with zero weights.
    """

    def __init__(self, doc_indices: np.ndarray, entries: np.ndarray):
        entries.sort()
        halves = entries.view("<u4")
        postings = Ragged(halves[::2], run_offsets(halves[1::2]))
        self._complements = _LOW_32_BITS_MASK - doc_indices
        self._terms = halves[1::2][postings.offsets[:-1]]
        # Append a sentinel term with no postings to represent all terms missing from this index.
        sizes = np.append(postings.lengths, 0)
        self._is_frequent = sizes > max(
            _DENSE_SHARE * len(doc_indices), _MIN_DENSE_POSTINGS
        )
        self._chunks = _chunk_postings(postings, np.where(self._is_frequent, 0, sizes))
        self._dense, frequent_terms = {}, np.flatnonzero(self._is_frequent).tolist()
        for term, weights in zip(
            frequent_terms, np.zeros((len(frequent_terms), len(doc_indices)), np.uint16)
        ):
            weights[postings[term] >> 16] = postings[term] & _LOW_16_BITS_MASK
            self._dense[term] = weights, int(weights.max())

    def hits(
        self, queries: Ragged, min_scores: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield query indices with a superset of each query's top `depth` hits that meet its minimum score."""
        term_lookup = np.full(
            self._terms.max(initial=0) + 2, len(self._terms), np.int32
        )
        term_lookup[self._terms] = np.arange(len(self._terms))
        terms, sizes = (
            Ragged(term_lookup.take(queries.values, mode="clip"), queries.offsets),
            self._chunks.lengths,
        )
        frequent = terms.where(self._is_frequent[terms.values])
        rare = terms.where((sizes > 0)[terms.values])
        starts, sizes, lengths = (
            self._chunks.offsets[rare.values],
            sizes[rare.values],
            rare.lengths,
        )
        posting_counts = rare.sums(sizes) * _POSTINGS_PER_CHUNK

        def gather_postings(query_indices: np.ndarray) -> Ragged:
            term_indices = concat_ranges(
                rare.offsets[query_indices], lengths[query_indices]
            )
            chunks = self._chunks.values.take(
                concat_ranges(starts[term_indices], sizes[term_indices]), axis=0
            )
            return Ragged(
                chunks.ravel(), lengths_to_offsets(posting_counts[query_indices])
            )

        is_broad = (frequent.lengths > 0) | (posting_counts > _FEW_POSTINGS)
        narrow, broad = np.flatnonzero(
            ~is_broad & (posting_counts > 0)
        ), np.flatnonzero(is_broad)
        narrow = narrow[np.argsort(posting_counts[narrow])]
        buffer, batch_size = np.zeros(
            _SCORES_PER_STEP, np.uint32
        ), _SCORES_PER_STEP // len(self._complements)
        for indices in (
            narrow[i : i + batch_size] for i in range(0, len(narrow), batch_size)
        ):
            yield indices, self._narrow_hits(
                gather_postings(indices), min_scores[indices], buffer
            )
        batch_size = _SCANNED_SCORES // len(self._complements)
        for indices in (
            broad[i : i + batch_size] for i in range(0, len(broad), batch_size)
        ):
            dense_terms = [frequent[index].tolist() for index in indices.tolist()]
            yield indices, self._broad_hits(
                dense_terms, gather_postings(indices), min_scores[indices], depth
            )

    def _narrow_hits(
        self, postings: Ragged, min_scores: np.ndarray, buffer: np.ndarray
    ) -> Ragged:
        """Score a batch of queries in time proportional to their posting count rather than the document count.

        `buffer` has one cell per (query, document) pair. It must be all zeros on entry and is reset before returning.
        """
        lengths = postings.lengths
        positions = postings.values >> 16
        cells = (
            np.repeat(np.arange(len(postings)) * len(self._complements), lengths)
            + positions
        )
        np.add.at(buffer, cells, postings.values & _LOW_16_BITS_MASK)
        scores = buffer.take(cells)
        (matches,) = (scores >= np.repeat(min_scores, lengths)).nonzero()
        # Deduplicate postings that share a cell by keeping the last one written.
        matched_cells = cells.take(matches)
        markers = matches.astype(np.uint32)
        buffer[matched_cells] = markers
        matches = matches[buffer.take(matched_cells) == markers]
        buffer[cells] = 0
        return Ragged(
            self._as_hits(positions.take(matches), scores.take(matches)),
            matches.searchsorted(postings.offsets),
        )

    def _broad_hits(
        self,
        dense_terms: list[list[int]],
        postings: Ragged,
        min_scores: np.ndarray,
        depth: int,
    ) -> Ragged:
        """Score every document against a small batch of queries."""
        num_docs = len(self._complements)
        scores = np.empty((len(postings), num_docs), np.uint32)
        positions = postings.values >> 16
        weights = postings.values & _LOW_16_BITS_MASK
        for query_scores, terms, (start, end) in zip(
            scores, dense_terms, pairwise(postings.offsets.tolist())
        ):
            self._sum_dense(query_scores, terms)
            np.add.at(query_scores, positions[start:end], weights[start:end])
        if min_scores.min() == 1 and (num_rows := num_docs // (4 * depth)):
            # Each column maximum comes from a distinct document, so at least `depth` documents meet this threshold.
            column_maxima = (
                scores[:, : num_rows * 4 * depth]
                .reshape(len(scores), num_rows, -1)
                .max(axis=1)
            )
            column_maxima.sort()
            min_scores = np.maximum(min_scores, column_maxima[:, -depth])
        matches = np.flatnonzero(scores >= min_scores[:, None])
        offsets = matches.searchsorted(np.arange(len(scores) + 1) * num_docs)
        return Ragged(self._as_hits(matches % num_docs, scores.take(matches)), offsets)

    def _sum_dense(self, scores: np.ndarray, terms: list[int]) -> None:
        """Sum weight vectors into `scores` using overflow-safe 16-bit subtotals, which is several times faster."""
        subtotals, headroom = [], 0
        for weights, max_weight in map(self._dense.get, terms):
            if max_weight > headroom:
                subtotals.append(weights.copy())
                headroom = _LOW_16_BITS_MASK
            else:
                subtotals[-1] += weights
            headroom -= max_weight
        scores[:] = subtotals.pop() if subtotals else 0
        for subtotal in subtotals:
            scores += subtotal

    def _as_hits(self, positions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.minimum(
            scores, _LOW_32_BITS_MASK >> 1, dtype=np.int64
        ) << 32 | self._complements.take(positions)


class _DocumentLayout:
    """Concatenation order of the documents, which are indexed in ID order. `places` has the shard in its high 32 bits.

    Each seed is followed by the neighbors that fit entirely in the rest of the sequence. The best remaining neighbor
    overflows into the next sequence, and becomes its seed if it is also in the batch and some of its nearest
    neighbors are unused. Otherwise, packing continues with the next unused seed.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        text_bytes: np.ndarray,
        sequence_tokens: int,
        shard_bytes: int,
    ):
        self.unused = np.ones(len(tokens), bool)
        self.needs_all_terms = np.zeros(len(tokens), bool)
        self.places = np.zeros(len(tokens), np.int64)
        self._tokens = tokens
        self._text_bytes = text_bytes
        self._sequence_tokens = sequence_tokens
        self._shard_bytes = shard_bytes
        self._shard = self._position = self._room = self._filled_bytes = 0

    def extend(
        self, hits: dict[int, np.ndarray], depth: int, shortened: set[int]
    ) -> bool:
        """Add seeds and their neighbors to the layout, and return whether `depth` hits were enough for most seeds.

        A seed with an unfilled sequence is deferred to the next search if more hits may exist or it is in `shortened`.
        """
        num_placed = num_depth_limited = 0
        for seed in sorted(hits):
            if self._filled_bytes >= self._shard_bytes:
                self._shard += 1
                self._position = self._room = self._filled_bytes = 0
            if not self.unused[seed]:
                continue
            while (
                seed in hits and self._filled_bytes < _SHARD_OVERRUN * self._shard_bytes
            ):
                docs = _LOW_32_BITS_MASK - (hits[seed] & _LOW_32_BITS_MASK)
                scores = hits[seed] >> 32
                is_available = self.unused[docs] & (docs != seed)
                max_available_score = scores.max(where=is_available, initial=0)
                if not self.unused[
                    seed
                ] and max_available_score <= _NEARLY * scores.max(
                    where=docs != seed, initial=0
                ):
                    break
                is_relevant = scores > _NEARLY * max_available_score
                selected, remaining_tokens = self._fill(
                    seed, docs[is_available & is_relevant]
                )
                if remaining_tokens > 0 and len(docs) == depth and is_relevant[-1]:
                    num_depth_limited += 1
                    break
                if remaining_tokens > 0 and seed in shortened:
                    self.needs_all_terms[seed] = True
                    break
                self._place(selected, remaining_tokens)
                num_placed += 1
                seed = selected[-1] if remaining_tokens <= 0 else None
        return num_placed >= num_depth_limited

    def _fill(self, seed: int, neighbors: np.ndarray) -> tuple[list[int], int]:
        """Return the documents to add for this seed and the remaining token capacity, which is negative on overflow."""
        selected = [seed] if self.unused[seed] else []
        capacity = (
            self._room - int(self._tokens[selected].sum())
        ) % self._sequence_tokens or self._sequence_tokens
        too_long = []
        for doc, num_tokens in zip(
            neighbors.tolist(), self._tokens[neighbors].tolist()
        ):
            if num_tokens <= capacity:
                selected.append(doc)
                capacity -= num_tokens
            else:
                too_long.append(doc)
        if capacity and too_long:
            return [*selected, too_long[0]], capacity - int(self._tokens[too_long[0]])
        return selected, capacity

    def _place(self, docs: list[int], remaining_tokens: int) -> None:
        self.unused[docs] = False
        self.places[docs] = (self._shard << 32) + self._position + np.arange(len(docs))
        self._position += len(docs)
        self._room = remaining_tokens % self._sequence_tokens
        self._filled_bytes += int(
            self._text_bytes[docs].sum()
        ) + _ROW_OVERHEAD_BYTES * len(docs)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_tokens: int = SEQUENCE_TOKENS,
    query_terms: int = 32,
    shard_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Split all documents into pieces packed into sequences. Only the last sequence of each shard can be short.

    Each piece has `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens`, its `sequence_id`,
    its `offset` in that sequence, and `ids` as little-endian uint32 values. Each seed's query uses its `query_terms`
    highest-weighted terms, with ties broken by lower ID. If the results do not fill the sequence, the search is retried
    with all of the seed's terms. Null text is treated as empty, and document IDs are handled as in `deduplicate_by_id`.
    """
    spark = configure_session(docs.sparkSession)
    texts = deduplicate_by_id(select_id_and_text(docs))
    encoder_bc = spark.sparkContext.broadcast(encoder)
    rows = materialize(
        texts.mapInArrow(
            lambda batches: _encode_batches(batches, encoder_bc.value), _ENCODED_SCHEMA
        ),
        level=1,
    )
    encoded = rows.where(F.col("doc_id").isNotNull())
    sizes = encoded.select("doc_id", "tokens", "bytes").toArrow().sort_by("doc_id")
    doc_ids_bc = spark.sparkContext.broadcast(sizes["doc_id"].to_numpy())
    layout = _DocumentLayout(
        sizes["tokens"].to_numpy(),
        sizes["bytes"].to_numpy(),
        sequence_tokens,
        shard_bytes,
    )
    text_bytes = pc.sum(sizes["bytes"], min_count=0).as_py()
    num_partitions = max(
        shard_count(text_bytes, _TERM_COUNT_BYTES_PER_TASK),
        2 * spark.sparkContext.defaultParallelism,
    )
    term_counts = rows.where(F.col("words").isNotNull()).coalesce(num_partitions)
    _fill_layout(
        layout,
        _materialize_all_profiles(term_counts, len(sizes), num_partitions),
        doc_ids_bc,
        query_terms,
    )
    positions_bc = spark.sparkContext.broadcast(layout.places)

    def lookup_positions(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            positions_bc.value[np.searchsorted(doc_ids_bc.value, doc_ids.to_numpy())]
        )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_shard(
            pa.Table.from_batches(batches).sort_by("place"), sequence_tokens
        )

    num_shards = int(layout.places.max(initial=0) >> 32) + 1
    num_tasks = max(
        num_shards // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    position = F.arrow_udf(lookup_positions, "long")("doc_id").alias("place")
    positioned = encoded.coalesce(num_tasks).select("doc_id", "tokens", "ids", position)
    sharded = repartition_by_shard(
        positioned.withColumn("shard", F.shiftright("place", 32)), "shard", num_tasks
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its `doc_ids`, their `offsets`, `n_tokens` and the padded `ids`.

    Sequences whose length is a power of two already fit a batch and are not padded.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(sequence_tokens)
        .cast("int")
    )
    padded_ids = F.call_function(
        "rpad", token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    doc_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", *doc_columns, "n_tokens", padded_ids.alias("ids")
    )


def _count_terms(doc_ids: np.ndarray, words: Words) -> pa.Table:
    """Return one row of term counts for a batch. Terms never span words, so only the word forms are tokenized.

    `counts` lists the term hashes in ascending order with their document frequencies. Occurrences are stored as
    delta-encoded indices into a flattened document-term matrix, so a repeated term has a delta of zero.
    """
    form_hashes = hashed_words(words.forms, ALPHANUMERIC)
    terms, term_indices = np.unique(form_hashes.values, return_inverse=True)
    doc_terms = words.joined(
        pack(term_indices.astype(np.int32), form_hashes.offsets), np.int32
    )
    doc_terms = Ragged(doc_terms.values.copy(), doc_terms.offsets)
    for row in doc_terms:
        row.sort()
    deltas = np.diff(
        np.repeat(np.arange(len(doc_terms)) * len(terms), doc_terms.lengths)
        + doc_terms.values,
        prepend=-1,
    )
    doc_freqs = np.bincount(doc_terms.values, deltas > 0).astype(np.uint32)
    counts = deal(
        terms, _TERM_SHARDS, terms=terms, documents=doc_freqs
    ).to_struct_array()
    return pa.table(
        {
            "doc_ids": [doc_ids.tobytes()],
            "words": [len(deltas)],
            "steps": [
                np.minimum(deltas, _LOW_16_BITS_MASK).astype(np.uint16).tobytes()
            ],
            "long_steps": [deltas[deltas >= _LOW_16_BITS_MASK].tobytes()],
            "counts": pa.ListArray.from_arrays([0, len(counts)], counts),
        }
    )


def _decode_term_counts(
    record: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, Ragged, np.ndarray]:
    """Return the document IDs, the term hashes, each document's indices into those hashes, and the term frequencies."""
    doc_ids = unpack(record["doc_ids"], np.int64).values
    terms = unpack(record["terms"].flatten(), np.int64).values
    deltas = unpack(record["steps"], np.uint16).values
    run_starts = np.flatnonzero(deltas > 0)
    nonzero_deltas = deltas.take(run_starts).astype(np.int64)
    nonzero_deltas[nonzero_deltas == _LOW_16_BITS_MASK] = unpack(
        record["long_steps"], np.int64
    ).values
    cells = nonzero_deltas.cumsum() - 1
    row_starts = np.arange(len(doc_ids) + 1) * len(terms)
    offsets = cells.searchsorted(row_starts)
    doc_terms = Ragged(cells - np.repeat(row_starts[:-1], np.diff(offsets)), offsets)
    return doc_ids, terms, doc_terms, np.diff(run_starts, append=len(deltas))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Yield each document's sizes and token IDs, followed by one row of term counts per batch."""
    for batch in filter(len, batches):
        texts, words = batch["text"], Words(batch["text"])
        token_ids = encoder.encode(texts, words)
        doc_columns = {
            "doc_id": batch["doc_id"],
            "tokens": token_ids.lengths.astype(np.int32),
            "bytes": pc.binary_length(texts).cast(pa.int32()),
            "ids": pack(token_ids.values, token_ids.offsets),
        }
        term_counts = _count_terms(batch["doc_id"].to_numpy(), words)
        yield from pa.concat_tables(
            [pa.table(doc_columns), term_counts], promote_options="default"
        ).to_batches()


def _aggregate_shared_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum document frequencies by term and keep the terms that occur in multiple documents."""
    partials = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for batch in batches:
        partials.append(
            (
                unpack(batch["terms"], np.int64).values,
                unpack(batch["documents"], np.uint32).values,
            )
        )
        if sum(len(terms) for terms, _ in partials) > 4 * len(partials[0][0]):
            partials = [sum_by_key(*map(np.concatenate, zip(*partials)))]
    terms, doc_freqs = sum_by_key(*map(np.concatenate, zip(*partials)))
    yield pa.record_batch(
        {"term": terms, "documents": doc_freqs.astype(np.float32)}
    ).filter(doc_freqs > 1)


def _corpus_statistics(
    tallies: DataFrame, documents: int, tasks: int
) -> _CorpusStatistics:
    counts = repartition_by_shard(
        tallies.select(F.inline("counts")), "shard", min(tasks, _TERM_SHARDS)
    )
    with scratch_scope(tallies.sparkSession):
        vocab = (
            store(
                counts.mapInArrow(_aggregate_shared_terms, "term long, documents float")
            )
            .toArrow()
            .sort_by("term")
        )
    mean_words = (tallies.agg(F.sum("words")).first()[0] or 1) / max(documents, 1)
    return _CorpusStatistics(
        vocab["term"].to_numpy(), vocab["documents"].to_numpy(), documents, mean_words
    )


def _compute_bm25_profiles(
    batches: Iterator[pa.RecordBatch], statistics: _CorpusStatistics
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct term IDs and their BM25 weights, excluding terms unique to that document."""
    for doc_ids, hashes, doc_terms, counts in (
        _decode_term_counts(batch.slice(i, 1))
        for batch in batches
        for i in range(len(batch))
    ):
        term_ids = (
            find_in_sorted(statistics.terms, hashes)
            .astype(np.int32)
            .take(doc_terms.values)
        )
        doc_lengths = doc_terms.sums(counts)
        terms = Ragged(term_ids, doc_terms.offsets).where(term_ids >= 0)
        counts = counts[term_ids >= 0]
        length_norm = np.repeat(
            _K1 * (1 - _B + _B * doc_lengths / statistics.mean_words), terms.lengths
        )
        weights = (
            statistics.idf.take(terms.values)
            * counts
            * (_K1 + 1)
            / (counts + length_norm)
        )
        weights = np.ceil(weights * _WEIGHT_UNITS).astype(np.uint16)
        profile = {
            "terms": pack(terms.values, terms.offsets),
            "weights": pack(weights, terms.offsets),
        }
        yield pa.record_batch({"doc_id": doc_ids, **profile})


@contextmanager
def _persist_profiles(profiles: DataFrame) -> Iterator[DataFrame]:
    """Persist profiles as temporary Parquet, uncompressed because they compress poorly and every search reads them."""
    root = Folder(profiles.sparkSession, get_checkpoint_root(profiles.sparkSession))
    with root.temporary("profiles") as name:
        path = f"{root.path}/{name}/rows"
        profiles.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="none"
        )
        yield profiles.sparkSession.read.schema(_PROFILES_SCHEMA).parquet(path)


@contextmanager
def _materialize_all_profiles(
    tallies: DataFrame, documents: int, tasks: int
) -> Iterator[DataFrame]:
    stats_bc = tallies.sparkSession.sparkContext.broadcast(
        _corpus_statistics(tallies, documents, tasks)
    )
    rows = tallies.select("doc_ids", "steps", "long_steps", "counts.terms")
    with _persist_profiles(
        rows.mapInArrow(
            lambda batches: _compute_bm25_profiles(batches, stats_bc.value),
            _PROFILES_SCHEMA,
        )
    ) as profiles:
        stats_bc.destroy()
        yield profiles


def _partition_per_core(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition per core. In light stages, Python task startup costs as much as processing the rows."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def _unused_profiles(
    profiles: DataFrame, ids: Broadcast, unused: np.ndarray
) -> Iterator[DataFrame]:
    unused_bc = profiles.sparkSession.sparkContext.broadcast(unused)

    def select_unused(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                unused_bc.value[np.searchsorted(ids.value, batch["doc_id"].to_numpy())]
            )

    with _persist_profiles(
        _partition_per_core(profiles).mapInArrow(select_unused, _PROFILES_SCHEMA)
    ) as remaining:
        unused_bc.destroy()
        yield remaining


def _fill_layout(
    layout: _DocumentLayout,
    profiles_context: AbstractContextManager[DataFrame],
    ids: Broadcast,
    query_terms: int,
) -> None:
    """Seed searches with the first unused documents until all are placed, using fewer, deeper queries on contention."""
    hits_per_search = min(
        max(_HITS_PER_DOCUMENT * len(layout.unused), _LEAST_HITS), _MOST_HITS
    )
    min_depth = _INITIAL_SEARCH_DEPTH
    num_stored = len(layout.unused)
    with ExitStack() as stack:
        profiles = stack.enter_context(profiles_context)
        while len(
            seeds := np.flatnonzero(layout.unused)[
                : max(hits_per_search // min_depth, 1)
            ]
        ):
            if (
                num_unused := np.count_nonzero(layout.unused)
            ) <= _LEFT_SHARE * num_stored and num_stored > _LEAST_SET_APART:
                with stack.pop_all():
                    profiles, num_stored = (
                        stack.enter_context(
                            _unused_profiles(profiles, ids, layout.unused)
                        ),
                        num_unused,
                    )
            depth = max(min_depth, hits_per_search // len(seeds))
            queries, is_shortened = _build_queries(
                profiles, ids.value[seeds], layout.needs_all_terms[seeds], query_terms
            )
            hits = _search(profiles, ids, layout.unused, seeds, queries, depth)
            is_depth_sufficient = layout.extend(
                hits, depth, set(seeds[is_shortened].tolist())
            )
            min_depth = (
                max(min_depth // 2, _INITIAL_SEARCH_DEPTH)
                if is_depth_sufficient
                else 4 * depth
            )


def _build_queries(
    profiles: DataFrame,
    doc_ids: np.ndarray,
    needs_all_terms: np.ndarray,
    query_terms: int,
) -> tuple[Ragged, np.ndarray]:
    """Return each seed's query terms and whether they were truncated. `doc_ids` must be in ascending order."""

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = unpack(batch["terms"], np.int32)
            masks = Ragged(np.ones(len(terms.values), bool), terms.offsets)
            sort_keys = (~unpack(batch["weights"], np.uint16).values).astype(
                np.int64
            ) << 32 | terms.values
            for mask, keys, needs_all in zip(
                masks, Ragged(sort_keys, terms.offsets), batch["all"].to_pylist()
            ):
                if len(keys) > query_terms and not needs_all:
                    mask[keys.argpartition(query_terms)[query_terms:]] = False
            top_terms = terms.where(masks.values)
            query = {
                "terms": pack(top_terms.values, top_terms.offsets),
                "shortened": top_terms.lengths < terms.lengths,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **query})

    seeds = profiles.sparkSession.createDataFrame(
        pa.table({"doc_id": doc_ids, "all": needs_all_terms})
    )
    profiles_in_range = profiles.where(
        F.col("doc_id").between(int(doc_ids[0]), int(doc_ids[-1]))
    )
    seed_profiles = _partition_per_core(
        profiles_in_range.join(F.broadcast(seeds), "doc_id")
    )
    queries = (
        seed_profiles.mapInArrow(
            select_top_terms, "doc_id long, terms binary, shortened boolean"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return unpack(queries["terms"], np.int32), queries["shortened"].to_numpy()


def _search(
    profiles: DataFrame,
    ids: Broadcast,
    unused: np.ndarray,
    seeds: np.ndarray,
    queries: Ragged,
    depth: int,
) -> dict[int, np.ndarray]:
    """Return the top `depth` hits for each seed among all unused documents.

    Every task evaluates every query, so only one task runs per core, processing its documents one index at a time.
    Identical queries are deduplicated, and their seeds share the result.
    """
    request_bc = profiles.sparkSession.sparkContext.broadcast((unused, seeds, queries))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker still holds the buffers that Arrow freed in its earlier tasks.
        pa.default_memory_pool().release_unused()
        unused, seeds, queries = request_bc.value
        distinct_queries, query_indices = dictionary_encode_rows(
            pack(queries.values, queries.offsets)
        )
        top_hits = _search_indexes(
            _build_indexes(batches, ids.value, unused),
            unpack(distinct_queries, np.int32),
            depth,
        )
        return _hits_to_batches(
            {
                seed: top_hits[i]
                for seed, i in zip(seeds.tolist(), query_indices.tolist())
            }
        )

    partial_hits = (
        _partition_per_core(profiles)
        .mapInArrow(search_partition, _HITS_SCHEMA)
        .repartition("seed")
    )
    hits = _partition_per_core(partial_hits).mapInArrow(
        lambda batches: _hits_to_batches(_merge_hits(batches, depth)), _HITS_SCHEMA
    )
    with scratch_scope(profiles.sparkSession):
        merged = _merge_hits(store(hits).toArrow().to_batches(), depth)
    request_bc.destroy()
    return merged


def _build_indexes(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, unused: np.ndarray
) -> Iterator[_InvertedIndex]:
    """Yield bounded-size inverted indexes that together cover all unused documents in the batches.

    Entries are appended to a single buffer and sorted in place to avoid holding a second copy in memory.
    """
    buffered_docs, entries = [], bytearray()

    def flush_index() -> _InvertedIndex:
        index = _InvertedIndex(np.array(buffered_docs), np.frombuffer(entries, "<i8"))
        buffered_docs.clear()
        entries.clear()
        return index

    for rows in (
        batch.slice(i, _ROWS_PER_STEP)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_STEP)
    ):
        doc_indices = np.searchsorted(ids, rows["doc_id"].to_numpy())
        if len(unused_rows := rows.filter(unused[doc_indices])):
            terms = unpack(unused_rows["terms"], np.int32)
            weights = unpack(unused_rows["weights"], np.uint16)
            positions = np.repeat(
                np.arange(
                    len(buffered_docs),
                    len(buffered_docs) + len(unused_rows),
                    dtype=np.uint16,
                ),
                terms.lengths,
            )
            entries += np.rec.fromarrays(
                [weights.values, positions, terms.values], "<u2,<u2,<i4"
            ).data
            buffered_docs += doc_indices[unused[doc_indices]].tolist()
        if (
            len(entries) >= 8 * _INDEX_ENTRIES
            or len(buffered_docs) + _ROWS_PER_STEP > _LOW_16_BITS_MASK
        ):
            yield flush_index()
    if buffered_docs:
        yield flush_index()


def _chunk_postings(postings: Ragged, sizes: np.ndarray) -> Ragged:
    """Split the first `sizes` postings of each term into fixed-size, zero-padded chunks."""
    offsets = lengths_to_offsets(-(-sizes // _POSTINGS_PER_CHUNK))
    chunks = np.zeros((offsets[-1], _POSTINGS_PER_CHUNK), np.uint32)
    for term_slice in starmap(
        slice, pairwise(run_offsets(offsets[:-1] // _CHUNKS_PER_STEP))
    ):
        term_postings = postings.values[
            concat_ranges(postings.offsets[term_slice], sizes[term_slice])
        ]
        chunks.ravel()[
            concat_ranges(offsets[term_slice] * _POSTINGS_PER_CHUNK, sizes[term_slice])
        ] = term_postings
    return Ragged(chunks, offsets)


def _search_indexes(
    indexes: Iterator[_InvertedIndex], queries: Ragged, depth: int
) -> list[np.ndarray]:
    """Return the top `depth` hits for each query across all indexes."""
    # Column 0 holds each query's lowest-ranked hit, or zero until the query has `depth` hits.
    top_hits = np.zeros((len(queries), depth), np.int64)
    for index in indexes:
        for query_indices, hits in index.hits(
            queries, np.maximum(top_hits[:, 0] >> 32, 1).astype(np.uint32), depth
        ):
            lengths = hits.lengths
            if max_hits := lengths.max():
                merged = np.zeros((len(query_indices), max_hits + depth), np.int64)
                merged[np.arange(max_hits + depth) < lengths[:, None]] = hits.values
                merged[:, max_hits:] = top_hits[query_indices]
                merged.partition(max_hits)
                top_hits[query_indices] = merged[:, max_hits:]
        # Free this index so it does not stay in memory while the next one is built.
        del index
    top_hits.sort()
    return [
        hits[:count]
        for hits, count in zip(
            top_hits[:, ::-1], np.count_nonzero(top_hits, axis=1).tolist()
        )
    ]


def _top_k_hits(hits: np.ndarray, depth: int) -> np.ndarray:
    """Return the top `depth` hits in descending order. Reorders the input array in place."""
    if len(hits) > 2 * depth:
        hits.partition(-depth)
        hits = hits[-depth:].copy()
    hits.sort()
    return hits[: -depth - 1 : -1]


def _merge_hits(batches: Iterator[pa.RecordBatch], depth: int) -> dict[int, np.ndarray]:
    results = defaultdict(list)
    for batch in batches:
        for seed, hits in zip(
            batch["seed"].to_pylist(), unpack(batch["hits"], np.int64)
        ):
            results[seed].append(hits)
            if len(results[seed]) == _RESULTS_PER_MERGE:
                results[seed] = [_top_k_hits(np.concatenate(results[seed]), depth)]
    return {
        seed: (
            _top_k_hits(np.concatenate(partials), depth)
            if len(partials) > 1
            else partials[0]
        )
        for seed, partials in results.items()
    }


def _hits_to_batches(hits_by_seed: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for seeds in batched(hits_by_seed, _ROWS_PER_BATCH):
        yield pa.record_batch(
            {
                "seed": list(seeds),
                "hits": [hits_by_seed[seed].tobytes() for seed in seeds],
            }
        )


def _pack_shard(shard: pa.Table, sequence_tokens: int) -> Iterator[pa.RecordBatch]:
    doc_lengths = shard["tokens"].to_numpy().astype(np.int64)
    token_bytes = unpack(shard["ids"], np.uint8).values
    token_ids = token_bytes.view(f"<u{len(token_bytes) // doc_lengths.sum()}")

    doc_starts = lengths_to_offsets(doc_lengths)
    boundaries = np.union1d(doc_starts, np.arange(0, doc_starts[-1], sequence_tokens))
    doc_indices = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": shard["doc_id"].to_numpy()[doc_indices],
            "start": boundaries[:-1] - doc_starts[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + boundaries[:-1] // sequence_tokens,
            "offset": boundaries[:-1] % sequence_tokens,
            "ids": pack(token_ids.astype("<u4"), boundaries),
        }
    )
    for row_indices in batched(range(len(pieces)), _ROWS_PER_BATCH):
        yield pieces.take(list(row_indices))
