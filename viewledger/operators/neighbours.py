"""Cosine nearest-neighbour search over sparse, non-negative vectors, without a pairwise self-join.

Each vector is added to the posting list of each of its features. Random-hyperplane LSH (Charikar, 2002) then splits
each list into buckets of roughly one tile. A task scores a tile by matrix multiplication and emits only the top k
matches per vector.

1. Each vector searches its own tiles to establish a similarity threshold.
2. Only a neighbour within a certain angle can significantly exceed that threshold, and its LSH code is unlikely to
   differ in many bits. The vector probes only the buckets within that Hamming radius (Lv et al., 2007), and only in
   the posting lists whose similarity upper bound allows such a neighbour (Bayardo et al., 2007).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.parsing import with_columns_evaluated_once
from viewledger.operators.joins import join_lookup
from viewledger.operators.ranking import top_per_group
from viewledger.storage import materialize
from viewledger.workers import ship_package

TILE_SIZE = 2_048

_MAX_HYPERPLANES = 20
_MATRIX_WIDTH = 512
_CELL_KEY = ("feature", "code")
_MATCHES_SCHEMA = "id string, peer string, similarity double"


def nearest_neighbours(
    entries: DataFrame,
    k: int,
    approx_ratio: float = 0.95,
    max_miss_prob: float = 0.005,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each vector's k nearest neighbours as `id`, `place`, `peer` and their exact cosine `similarity`.

    `entries` has a string `id`, a `feature` and a positive `value`. The recall guarantee holds for every vector at
    any data size: if the k-th result scores below `approx_ratio` times a neighbour's similarity, that neighbour is
    missed with probability at most `max_miss_prob`. With `approx_ratio=1` and `max_miss_prob=0` the search is exact.
    """
    ship_package(entries.sparkSession)
    postings = _with_lsh_codes(_build_postings(_normalize_vectors(entries)), tile_size)
    buckets = materialize(
        postings.groupBy(*_CELL_KEY).agg(
            F.ceil(F.count("*") / tile_size).alias("parts")
        )
    )
    members = join_lookup(postings, buckets, _CELL_KEY).withColumn(
        "part", F.pmod(F.xxhash64("id", *_CELL_KEY), "parts")
    )

    initial_tiles = members.withColumns(
        {"row": F.lit(0), "is_candidate": F.lit(True), "to_beat": F.lit(0.0)}
    )
    initial_matches = materialize(_top_k_matches(_search(initial_tiles, k), k))
    probes = _build_probes(
        members,
        initial_matches.where(F.col("place") == k),
        buckets,
        approx_ratio,
        max_miss_prob,
    )
    return _top_k_matches(
        initial_matches.drop("place").unionByName(
            _search(_probed_tiles(members, probes, tile_size), k)
        ),
        k,
    )


def _normalize_vectors(entries: DataFrame) -> DataFrame:
    value = F.col("value").cast("double")
    pair = F.struct(F.xxhash64("feature").alias("feature"), value.alias("value"))
    vectors = entries.groupBy("id").agg(
        F.sort_array(F.collect_list(pair)).alias("own"),
        F.sqrt(F.sum(value * value)).alias("norm"),
    )
    weights = F.transform("own.value", lambda x: x / F.col("norm"))
    return materialize(
        vectors.select(
            "id", F.col("own.feature").alias("features"), weights.alias("weights")
        )
    )


def _build_postings(vectors: DataFrame) -> DataFrame:
    exploded = vectors.select("*", F.posexplode("features").alias("index", "feature"))
    return exploded.withColumn("weight", F.get("weights", "index")).drop("index")


def _with_lsh_codes(postings: DataFrame, tile_size: int) -> DataFrame:
    """Add `planes`, the posting list's hyperplane count, and `code`, an LSH code with one bit per hyperplane."""

    def append_sign_bit(code: Column, plane: Column) -> Column:
        terms = F.zip_with(
            "features",
            "weights",
            lambda axis, weight: weight
            * _standard_normal(F.col("feature"), plane, axis),
        )
        return code * 2 + (_array_sum(terms) > 0).cast("int")

    num_planes = F.least(
        F.ceil(F.log2(F.ceil(F.count("*") / tile_size))), F.lit(_MAX_HYPERPLANES)
    ).cast("int")
    plane_counts = postings.groupBy("feature").agg(num_planes.alias("planes"))
    lsh_code = F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(_MAX_HYPERPLANES)), 1, "planes"),
        F.lit(0),
        append_sign_bit,
    )
    return join_lookup(postings, plane_counts, ["feature"], "inner").withColumn(
        "code", lsh_code
    )


def _standard_normal(*seed: Column) -> Column:
    """Generate a deterministic standard normal sample from the seed using the Box-Muller transform."""
    u1, u2 = (
        (F.pmod(F.xxhash64(*seed, F.lit(n)), F.lit(1 << 52)) + 1) / (1 << 52)
        for n in (1, 2)
    )
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def _build_probes(
    members: DataFrame,
    kth_best: DataFrame,
    buckets: DataFrame,
    approx_ratio: float,
    max_miss_prob: float,
) -> DataFrame:
    """Return one row per query vector and tile to probe, with the similarity threshold in `to_beat`."""
    split_postings = members.where(F.col("planes") > 0).drop("part", "parts")
    queries = split_postings.join(kth_best.select("id", "similarity"), "id", "left")
    queries = queries.withColumn("to_beat", F.coalesce("similarity", F.lit(0.0)))
    target_similarity = F.col("to_beat") / approx_ratio
    # If a neighbour shares none of the higher-weight features, the norm of the remaining weights bounds its similarity.
    residual_squares = F.transform(
        "weights",
        lambda weight: F.when(weight <= F.col("weight"), weight * weight).otherwise(
            0.0
        ),
    )
    eligible = queries.where(
        F.least(F.sqrt(_array_sum(residual_squares)), F.lit(1.0)) > target_similarity
    )

    all_codes = F.sequence(F.lit(0), F.pow(2, "planes").cast("int") - 1)
    probe_codes = F.filter(
        all_codes,
        lambda code: F.bit_count(code.bitwiseXOR(F.col("code"))) <= F.col("radius"),
    )
    with_radius = with_columns_evaluated_once(
        eligible,
        radius=_hamming_radius(F.acos(target_similarity) / math.pi, max_miss_prob),
    )
    probes = join_lookup(
        with_radius.withColumn("code", F.explode(probe_codes)),
        buckets,
        _CELL_KEY,
        "inner",
    )
    return probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )


def _hamming_radius(bit_flip_prob: Column, max_miss_prob: float) -> Column:
    """Return the smallest Hamming distance that two LSH codes exceed with probability at most `max_miss_prob`.

    Each bit differs independently with probability `bit_flip_prob`.
    """
    num_planes = F.col("planes")

    def binomial_pmf(count: Column) -> Column:
        combinations = (
            F.factorial(num_planes)
            / F.factorial(count)
            / F.factorial(num_planes - count)
        )
        return (
            combinations
            * F.pow(bit_flip_prob, count)
            * F.pow(1 - bit_flip_prob, num_planes - count)
        )

    def tail_exceeds_limit(min_distance: Column) -> Column:
        return (
            _array_sum(F.transform(F.sequence(min_distance, num_planes), binomial_pmf))
            > max_miss_prob
        )

    return F.size(F.filter(F.sequence(F.lit(0), num_planes), tail_exceeds_limit)) - 1


def _probed_tiles(members: DataFrame, probes: DataFrame, tile_size: int) -> DataFrame:
    """Split each probed tile's queries into batches of about `tile_size` and replicate its members to every batch."""
    tile_key = [*_CELL_KEY, "part"]
    probes = materialize(
        probes.select(*tile_key, "id", "features", "weights", "to_beat")
    )
    batch_counts = probes.groupBy(*tile_key).agg(
        F.ceil(F.count("*") / tile_size).alias("rows")
    )
    queries = join_lookup(probes, batch_counts, tile_key, "inner").withColumn(
        "row", F.pmod(F.xxhash64("id"), "rows")
    )
    batch_index = F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    candidates = join_lookup(members, batch_counts, tile_key, "inner").withColumn(
        "row", batch_index
    )
    return queries.unionByName(candidates, allowMissingColumns=True).withColumn(
        "is_candidate", F.isnull("to_beat")
    )


def _search(tiles: DataFrame, k: int) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, k)

    tile_key = [*_CELL_KEY, "part", "row"]
    df = tiles.select(*tile_key, "id", "features", "weights", "is_candidate", "to_beat")
    return df.groupBy(*tile_key).applyInArrow(search_tile, _MATCHES_SCHEMA)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("id", "peer").agg(
        F.max("similarity").alias("similarity")
    )
    ranked = top_per_group(deduplicated, ["id"], [F.desc("similarity"), "peer"], k)
    return ranked.select("id", "place", "peer", "similarity")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """For each row with a `to_beat` threshold, return the k most similar candidates that exceed it."""
    ids, features, weights = (
        tile[name].combine_chunks() for name in ("id", "features", "weights")
    )
    thresholds = tile["to_beat"].to_numpy()
    queries = np.flatnonzero(~np.isnan(thresholds))
    candidates = np.flatnonzero(tile["is_candidate"].to_numpy())
    similarity = np.minimum(_dot_products(features, weights, queries, candidates), 1.0)
    encoded_ids = ids.dictionary_encode().indices.to_numpy()
    similarity[encoded_ids[queries, None] == encoded_ids[None, candidates]] = 0.0

    top_indices = (
        np.argsort(-similarity, axis=1)
        if len(candidates) <= k
        else np.argpartition(-similarity, k, axis=1)[:, :k]
    )
    scores = np.take_along_axis(similarity, top_indices, axis=1)
    query_idx, match_idx = np.nonzero(scores > thresholds[queries, None])
    neighbour_ids = ids.take(candidates[top_indices[query_idx, match_idx]])
    return pa.table(
        {
            "id": ids.take(queries[query_idx]),
            "peer": neighbour_ids,
            "similarity": scores[query_idx, match_idx],
        }
    )


def _dot_products(
    features: pa.Array, weights: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise dot products between two sets of rows, using dense feature blocks of bounded width."""
    _, feature_idx, feature_counts = np.unique(
        features.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # A feature found in only one row adds nothing to products between different rows, so it needs no column.
    is_shared = feature_counts[feature_idx] > 1
    block_idx, col_idx = np.divmod(
        (np.cumsum(feature_counts > 1) - 1)[feature_idx[is_shared]], _MATRIX_WIDTH
    )
    row_idx = pc.list_parent_indices(features).to_numpy()[is_shared]
    values = weights.flatten().to_numpy()[is_shared]
    products = np.zeros((len(left), len(right)))
    for block_mask in (block_idx == block for block in np.unique(block_idx)):
        matrix = np.zeros((len(features), col_idx[block_mask].max() + 1))
        matrix[row_idx[block_mask], col_idx[block_mask]] = values[block_mask]
        products += matrix[left] @ matrix[right].T
    return products
