"""Group near-duplicate documents using an exact Jaccard similarity join on parity sketches.

1. Screen out documents that share too few sketch blocks with the corpus to have a match. This removes most of them.
2. Deduplicate documents with identical shingle sets.
3. Assign each set to the buckets of its rarest blocks, using enough blocks that any two similar sets share a
   bucket (prefix filtering). Buckets with the same central set are merged.
4. Link sets within buckets. Each set is first compared with one central member, which connects a group of
   near-duplicates in linear time. After that, only sets in different components are compared, in bounded tiles, by
   the Hamming distance of their sketches. Every link is verified against the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    Ragged,
    deal,
    mix64,
    lengths_to_offsets,
    pack,
    run_offsets,
    run_start_mask,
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
from viewledger.llm.parity_sketches import JaccardSimilarity
from viewledger.llm.text import iter_batch_slices
from viewledger.operators.graphs import connected_components
from viewledger.operators.joins import join_lookup

TILE_SIDE = 128

_SHARD_BYTES = 12 * MEGABYTE
_SHARDS_PER_FILE = 8
_TILE_SIDE_SHINGLES = 1 << 22
_REPEAT_MARKER = 0
_OWNERS_SCHEMA = "doc_ids binary, needed binary"
_SKETCHES_SCHEMA = "doc_id long, band long, size long, needed long, signatures array<long>, bits binary"
_PAIRS_SCHEMA = "one long, other long"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    There are no false negatives, and the similarity threshold is inclusive. A document with null text or no words
    forms its own group. Ids are handled as in `deduplicate_by_id`. `tile_side` affects only task size.
    """
    return _compute_groups(
        deduplicate_by_id(select_id_and_text(docs)), similarity, tile_side
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the document with the smallest id in each group from `near_duplicate_groups`, unchanged."""
    docs = deduplicate_by_id(docs)
    groups = _compute_groups(select_id_and_text(docs), similarity, TILE_SIDE)
    duplicates = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(store(duplicates), "doc_id", "left_anti")


def _compute_groups(
    texts: DataFrame, similarity: JaccardSimilarity, tile_side: int
) -> DataFrame:
    spark = configure_session(texts.sparkSession)
    num_shards = shard_count(
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, _SHARD_BYTES
    )
    # Limit the file count: output per shard is small, and Hadoop may fork processes from the executor for each file
    # on a mounted disk. A task that writes several shards still processes them one at a time.
    num_files = max(
        num_shards // _SHARDS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    # Candidate ids grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    candidates = store(
        _screen_candidates(texts, similarity, num_shards).coalesce(num_files)
    ).hint("shuffle_hash")
    documents = store(
        _shingle_sets(texts.join(candidates, "doc_id", "left"), similarity)
    )
    sets = store(
        documents.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"))
        .coalesce(num_files)
    )
    labels = _find_set_components(sets.drop("digest"), similarity, tile_side)
    labels_by_digest = _with_component_labels(
        sets.select("doc_id", "digest"), labels
    ).drop("doc_id")
    labelled_docs = documents.join(labels_by_digest, "digest").select(
        "doc_id", "n_shingles", "component"
    )
    singletons = documents.where(F.col("digest").isNull()).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return (
        labelled_docs.union(singletons)
        .coalesce(num_files)
        .withColumnRenamed("component", "component_id")
    )


def _screen_candidates(
    texts: DataFrame, similarity: JaccardSimilarity, num_shards: int
) -> DataFrame:
    """Return the ids of documents that share enough blocks with the rest of the corpus to possibly have a match.

    Signatures are packed and truncated to 32 bits within their shard for the shuffle. Hash collisions can only
    cause false positives.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                (
                    sketches.signatures.values,
                    doc_ids[sketches.rows],
                    sketches.needed,
                    sketches.signatures.lengths,
                )
                for doc_ids, sets in _iter_shingle_sets(batch, similarity)
                for sketches in similarity.sketches(sets)
            ]
            if entries:
                signatures, doc_ids, min_shared, counts = map(
                    np.concatenate, zip(*entries)
                )
                signatures = _salt_repeats(signatures)
                owners = {
                    "doc_ids": np.repeat(doc_ids, counts),
                    "needed": np.repeat(min_shared.astype(np.int32), counts),
                }
                yield deal(
                    signatures, num_shards, keys=signatures.astype(np.uint32), **owners
                )

    # Sort first: salting depends on row order, and a retried task must produce exactly the same output.
    packed_signatures = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_signatures, f"shard long, keys binary, {_OWNERS_SCHEMA}"
    )
    by_shard = repartition_by_shard(packed_signatures, "shard", num_shards).groupBy(
        "shard"
    )
    shared_owners = by_shard.applyInArrow(
        lambda shard: _shared_signature_owners(shard, num_shards),
        f"shard long, {_OWNERS_SCHEMA}",
    )
    candidates = (
        repartition_by_shard(shared_owners, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(_filter_by_shared_count, "doc_id long")
    )
    return candidates.withColumn("passed", F.lit(True))


def _iter_shingle_sets(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[np.ndarray, Ragged]]:
    for rows in iter_batch_slices(batch["text"], MEGABYTE // 2):
        yield batch["doc_id"][rows].to_numpy(), similarity.shingles(batch["text"][rows])


def _salt_repeats(signatures: np.ndarray) -> np.ndarray:
    """Salt repeated signatures in place to avoid skew.

    Two occurrences are enough for a shard to detect a repeat, so the rest are marked as repeats and spread evenly.
    """
    order = np.argsort(signatures)
    runs = Ragged(order, run_offsets(signatures[order]))
    lengths = runs.lengths[runs.lengths > 2]
    repeats = order[np.repeat(runs.lengths > 2, runs.lengths)]
    starts = lengths_to_offsets(lengths)[:-1]
    first, last = (
        np.repeat(ufunc.reduceat(repeats, starts), lengths)
        for ufunc in (np.minimum, np.maximum)
    )
    salt_indices = repeats[(first < repeats) & (repeats < last)]
    signatures[salt_indices] = (
        mix64(signatures[salt_indices] + salt_indices.view(np.uint64)) << 32
        | _REPEAT_MARKER
    )
    return signatures


def _shared_signature_owners(shard: pa.Table, num_shards: int) -> pa.Table:
    """Return the source document of each occurrence of a repeated signature, sharded by document id."""
    keys = unpack(shard["keys"], np.uint32).values
    entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    keys = entries >> 32
    is_run_start = run_start_mask(keys)
    shared = entries[
        ~(is_run_start & np.append(is_run_start[1:], True)) | (keys == _REPEAT_MARKER)
    ].astype(np.uint32)
    doc_ids = unpack(shard["doc_ids"], np.int64).values
    min_shared = unpack(shard["needed"], np.int32).values
    return pa.table(
        deal(
            mix64(doc_ids[shared].view(np.uint64)),
            num_shards,
            doc_ids=doc_ids[shared],
            needed=min_shared[shared],
        )
    )


def _filter_by_shared_count(owners: pa.Table) -> pa.Table:
    doc_ids = unpack(owners["doc_ids"], np.int64).values
    min_shared = unpack(owners["needed"], np.int32).values
    sketches = pa.table({"doc_id": doc_ids, "needed": min_shared}).group_by(
        ["doc_id", "needed"], use_threads=False
    )
    candidates = sketches.aggregate([([], "count_all")]).filter(
        pc.field("count_all") >= pc.field("needed")
    )
    return pa.table({"doc_id": candidates["doc_id"].unique()})


def _shingle_sets(screened_docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return every document's shingle count, plus the shingle set and its digest for those that passed screening."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_ids = batch["doc_id"].filter(batch["passed"]).to_numpy()
            for doc_ids, sets in _iter_shingle_sets(batch, similarity):
                candidate_sets = sets.where(
                    np.repeat(np.isin(doc_ids, candidate_ids), sets.lengths)
                )
                shingles = pack(candidate_sets.values, candidate_sets.offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_shingles": sets.lengths,
                        "shingles": shingles,
                    }
                )

    shingled_docs = screened_docs.mapInArrow(
        compute_shingles, "doc_id long, n_shingles long, shingles binary"
    )
    return shingled_docs.withColumn(
        "digest", F.when(F.length("shingles") > 0, F.md5("shingles"))
    )


def _find_set_components(
    sets: DataFrame, similarity: JaccardSimilarity, tile_side: int
) -> DataFrame:
    """Return the `component` of every `doc_id` that is connected to a smaller id."""
    sketches = store(_build_sketches(sets, similarity))
    members = store(_merge_buckets_by_centre(store(_bucket_members(sketches))))
    labels = connected_components(
        _verify_pairs(_pairs_with_centres(members), sets, similarity)
    ).toDF("doc_id", "component")
    # Try each set's nearest neighbour in another component first, to merge components without emitting all pairs.
    for nearest_only in (True, False):
        members = store(
            _filter_multi_component_buckets(
                _with_component_labels(
                    members.select("bucket", "band", "doc_id"), labels
                )
            )
        )
        if members.isEmpty():
            break
        tiles = _build_tiles(
            members.join(sketches.drop("signatures", "needed"), ["doc_id", "band"]),
            tile_side,
        )
        candidate_pairs = store(
            tiles.mapInArrow(
                partial(_find_candidate_pairs, similarity, nearest_only), _PAIRS_SCHEMA
            ).distinct()
        )
        if candidate_pairs.isEmpty():
            break
        labels = connected_components(
            labels.union(_verify_pairs(candidate_pairs, sets, similarity))
        ).toDF("doc_id", "component")
    return labels


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _build_sketches(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = unpack(batch["shingles"], np.uint64)
            for sketches in similarity.sketches(shingles):
                offsets = sketches.signatures.offsets
                signatures = sketches.signatures.values
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(sketches.rows),
                        "band": sketches.bands,
                        "size": shingles.lengths[sketches.rows],
                        "needed": sketches.needed,
                        "signatures": pa.ListArray.from_arrays(
                            offsets.astype(np.int32), signatures.view(np.int64)
                        ),
                        "bits": pack(sketches.bits.values, sketches.bits.offsets),
                    }
                )

    return sets.mapInArrow(compute_sketches, _SKETCHES_SCHEMA)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Assign each set to the buckets of its shared blocks, excluding the `needed` - 1 most frequent.

    Blocks that occur in exactly the same sets share a bucket. `centrality` measures how many sets contain a typical
    block of this set, and is highest for the original in a group of near-duplicates.
    """
    blocks = sketches.select(
        "doc_id", "band", "needed", F.explode("signatures").alias("signature")
    )
    buckets = blocks.groupBy("signature").agg(
        F.count("*").alias("sets"),
        F.bit_xor(F.xxhash64("doc_id", "band")).alias("bucket"),
    )
    shared_blocks = join_lookup(
        blocks, buckets.where(F.col("sets") > 1), ["signature"], "inner"
    )
    block_counts = (
        shared_blocks.repartition("doc_id")
        .groupBy("doc_id", "band", "needed", "sets", "bucket")
        .count()
    )
    sketch_window = Window.partitionBy("doc_id", "band")
    ranked = block_counts.withColumns(
        {
            "as_frequent": F.sum("count").over(
                sketch_window.orderBy(F.desc("sets"), "bucket")
            ),
            "centrality": F.sum(F.col("sets") * F.col("count")).over(sketch_window)
            / F.col("needed"),
        }
    )
    return ranked.where(F.col("as_frequent") >= F.col("needed")).select(
        "bucket", "band", "doc_id", "centrality"
    )


def _merge_buckets_by_centre(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same `centre`, the member with the highest centrality.

    Near-duplicates share hundreds of almost identical buckets and would otherwise be compared in each of them.
    """
    centre = F.struct((-F.col("centrality")).alias("remoteness"), "doc_id")
    centres = members.groupBy("bucket").agg(F.min(centre).alias("centre"))
    merged = (
        join_lookup(members, centres, ["bucket"], "inner")
        .select("doc_id", "band", "centre")
        .distinct()
    )
    return merged.withColumn("bucket", F.xxhash64("band", "centre.doc_id"))


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Pair each set with the most central set that it shares a bucket with."""
    best_centres = members.groupBy("doc_id").agg(F.min("centre")["doc_id"])
    return best_centres.toDF("one", "other").where(F.col("one") != F.col("other"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets. `is_stranger` flags those outside the bucket's largest component."""
    largest = F.max(F.struct("count", "component"))
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - largest["count"]).alias("strangers"),
            largest["component"].alias("largest"),
        )
    )
    filtered_members = join_lookup(
        members, buckets.where(F.col("strangers") > 0), ["bucket"], "inner"
    )
    return filtered_members.withColumn(
        "is_stranger", F.col("component") != F.col("largest")
    ).drop("largest")


def _build_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Split each bucket's cross join of `is_stranger` members with all members into tiles.

    Each tile is one row with `left` and `right` lists of bounded length.
    """
    side = F.least(F.lit(tile_side), F.ceil(_TILE_SIDE_SHINGLES / F.pow(2, "band")))
    num_rows = F.ceil(F.col("strangers") / side)
    num_columns = F.ceil(F.col("members") / side)
    doc_hash = F.xxhash64("doc_id")

    def make_position(row: Column, column: Column, on_left: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(on_left).alias("on_left")
        )

    right_positions = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: make_position(row, F.pmod(doc_hash, num_columns), False),
    )
    left_positions = F.transform(
        F.sequence(F.lit(0), num_columns - 1),
        lambda column: make_position(F.pmod(doc_hash, num_rows), column, True),
    )
    positions = F.when(
        F.col("is_stranger"), F.concat(left_positions, right_positions)
    ).otherwise(right_positions)
    tile_members = members.select(
        "bucket",
        F.struct("doc_id", "component", "size", "bits").alias("set"),
        F.inline(positions),
    )
    return tile_members.groupBy("bucket", "row", "column").agg(
        F.collect_list(F.when(F.col("on_left"), F.col("set"))).alias("left"),
        F.collect_list(F.when(~F.col("on_left"), F.col("set"))).alias("right"),
    )


class _TileSides:
    """The left or right side of a batch of tiles, flattened into arrays."""

    def __init__(self, lists: pa.ListArray):
        sets = lists.flatten()
        self.offsets = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
        self.doc_ids, self.components, self.sizes = (
            sets.field(index).to_numpy() for index in range(3)
        )
        self.bits = unpack(sets.field("bits"), np.uint8)


def _find_candidate_pairs(
    similarity: JaccardSimilarity, nearest_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs from different components whose Hamming distance does not rule out a match."""
    for batch in filter(len, batches):
        left = _TileSides(batch["left"])
        right = _TileSides(batch["right"])
        pairs = set()
        for tile in range(len(batch)):
            start, end = right.offsets[tile : tile + 2]
            if start == end:
                continue
            bits = right.bits.values[
                right.bits.offsets[start] : right.bits.offsets[end]
            ].reshape(end - start, -1)
            doc_ids, components, sizes = (
                right.doc_ids[start:end],
                right.components[start:end],
                right.sizes[start:end],
            )
            for i in range(*left.offsets[tile : tile + 2]):
                hamming = np.bitwise_count(bits ^ left.bits[i]).sum(
                    axis=1, dtype=np.int64
                )
                slack = similarity.tolerance(left.sizes[i], sizes) - np.maximum(
                    hamming, abs(sizes - left.sizes[i])
                )
                candidates = np.flatnonzero(
                    (slack >= 0) & (components != left.components[i])
                )
                if nearest_only and len(candidates):
                    candidates = candidates[
                        np.lexsort((doc_ids[candidates], -slack[candidates]))[:1]
                    ]
                left_id = int(left.doc_ids[i])
                pairs.update(
                    (max(left_id, right_id), min(left_id, right_id))
                    for right_id in doc_ids[candidates].tolist()
                )
        pair_ids = np.array(list(pairs), np.int64).reshape(-1, 2)
        yield pa.record_batch({"one": pair_ids[:, 0], "other": pair_ids[:, 1]})


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = map(
                similarity.holds,
                unpack(batch["one_set"], np.uint64),
                unpack(batch["other_set"], np.uint64),
            )
            yield batch.select(["one", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    pairs_with_sets = pairs.join(sets.toDF("one", "one_set"), "one").join(
        sets.toDF("other", "other_set"), "other"
    )
    return pairs_with_sets.mapInArrow(verify, _PAIRS_SCHEMA)
