"""Graph operators: successor chain traversal and connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import join_lookup
from viewledger.storage import materialize

SHORT_CHAIN_LINKS = 500


def traverse_chains(
    links: DataFrame,
    chain_keys: Sequence[str],
    start_node: str,
    max_in_row_links: int = SHORT_CHAIN_LINKS,
) -> DataFrame:
    """Traverse each chain from `start_node` until a node has no successor or a cycle is detected.

    `links` contains the `chain_keys` columns, `node` (unique within its chain, or null) and `successor`; it is
    scanned several times. Returns the `chain_keys` columns, a 1-based `step`, `node` and `is_last`. A successor
    with no row of its own in `links` is still visited.

    Chains of up to `max_in_row_links` links are collected into a single row and traversed there. Longer chains are
    never collected: they are traversed with joins, in a number of iterations logarithmic in their length.
    """
    long_chains = (
        links.groupBy(*chain_keys)
        .count()
        .where(F.col("count") > max_in_row_links)
        .select(*chain_keys)
    )
    if long_chains.isEmpty():
        return _traverse_in_row(links, chain_keys, start_node)
    long_chains = materialize(long_chains)
    return _traverse_in_row(
        join_lookup(links, long_chains, chain_keys, "left_anti"), chain_keys, start_node
    ).unionByName(
        _traverse_by_pointer_doubling(
            join_lookup(links, long_chains, chain_keys, "left_semi"),
            long_chains,
            chain_keys,
            start_node,
        )
    )


def _traverse_in_row(
    links: DataFrame, chain_keys: Sequence[str], start_node: str
) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        next_node = F.try_element_at("successors", F.element_at(path, -1))
        return F.when(
            ~F.array_contains(path, next_node), F.array_append(path, next_node)
        ).otherwise(path)

    entries = F.collect_list(
        F.when(F.col("node").isNotNull(), F.struct("node", "successor"))
    )
    path = F.aggregate(
        F.map_keys("successors"),
        F.array(F.lit(start_node)).cast("array<string>"),
        extend_path,
    )
    return (
        links.groupBy(*chain_keys)
        .agg(F.map_from_entries(entries).alias("successors"))
        .select(*chain_keys, path.alias("path"))
        .select(
            *chain_keys,
            F.size("path").alias("steps"),
            F.posexplode_outer("path").alias("index", "node"),
        )
        .select(
            *chain_keys,
            (F.col("index") + 1).alias("step"),
            "node",
            (F.col("index") + 1 == F.col("steps")).alias("is_last"),
        )
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, chains: DataFrame, chain_keys: Sequence[str], start_node: str
) -> DataFrame:
    """Traverse chains by pointer doubling: each iteration extends the first n steps and the n-hop pointers to 2n."""
    node_keys = [*chain_keys, "node"]

    def follow_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
        return (
            df.join(pointers, node_keys)
            .drop("node")
            .withColumnRenamed("successor", "node")
        )

    pointers = links.where(F.col("successor").isNotNull()).select(
        *node_keys, "successor"
    )
    visited = chains.select(
        *chain_keys, F.lit(start_node).alias("node"), F.lit(1).alias("step")
    )
    stride = 1
    while True:
        next_nodes = follow_pointers(visited, pointers).withColumn(
            "step", F.col("step") + stride
        )
        visited = materialize(
            visited.unionByName(next_nodes)
            .groupBy(*node_keys)
            .agg(F.min("step").alias("step"))
        )
        stride *= 2
        active_chains = visited.where(F.col("step") == stride).select(*chain_keys)
        if active_chains.isEmpty():
            break
        active_pointers = join_lookup(
            pointers, active_chains, chain_keys, "left_semi"
        ).toDF(*chain_keys, "origin", "node")
        doubled_pointers = follow_pointers(active_pointers, pointers).select(
            *chain_keys, "origin", "node"
        )
        pointers = materialize(doubled_pointers.toDF(*node_keys, "successor"))
    chain_lengths = visited.groupBy(*chain_keys).agg(F.max("step").alias("steps"))
    return join_lookup(visited, chain_lengths, chain_keys).select(
        *chain_keys, "step", "node", (F.col("step") == F.col("steps")).alias("is_last")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked `node` to `component`, the minimum node in its component. That root node has no output row.

    `edges` must have two columns. Implements the alternating large-star and small-star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and
    adjacency lists are never collected.
    """
    edges = materialize(_orient_edges(edges))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    pairs = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return pairs.where(F.col("high") != F.col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    with_min_neighbour = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return with_min_neighbour.select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = join_lookup(edges, _min_neighbours(edges), ["high"])
    return _orient_edges(
        with_min_neighbour.select(F.explode(F.array("high", "low")), "least")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lesser"), F.count("*").alias("neighbours")
    )
    return degrees.where((F.col("lesser") > 0) & (F.col("neighbours") > 1)).isEmpty()
