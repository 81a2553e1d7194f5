"""Tests for the generic operators against in-memory reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import (
    assert_same_rows,
    changed_partitions,
    read_visible_files,
    make_df,
    to_tuples,
)
from tests.samples import day
from viewledger.operators import graphs, merge, ranking
from viewledger.operators.neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def grouped_values() -> list[tuple]:
    """Return skewed data: one hot group with ties and mixed magnitudes and signs, plus two small groups."""
    rng = random.Random(2)
    hot_values = [
        rng.choice([-1, 1, 1]) * rng.randrange(10 ** rng.randrange(1, 16))
        for _ in range(600)
    ]
    return [
        *(("hot", value) for value in hot_values),
        ("alone", 5),
        ("tied", 0),
        ("tied", 0),
    ]


def test_rank_counts_report_lower_higher_and_total_rows_per_group(
    spark, grouped_values
):
    def compute_rank_counts(group: str, value: int) -> tuple:
        peers = [other for name, other in grouped_values if name == group]
        return (
            group,
            value,
            sum(other < value for other in peers),
            sum(other > value for other in peers),
            len(peers),
        )

    df = make_df(spark, {"group": "string", "value": "bigint"}, grouped_values)
    assert_same_rows(
        ranking.with_rank_counts(df, ["group"], "value"),
        [compute_rank_counts(*row) for row in grouped_values],
    )


def test_quantiles_are_exact_and_interpolated(spark, grouped_values):
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "upper": 0.9,
        "greatest": 1.0,
    }
    df = make_df(spark, {"group": "string", "value": "bigint"}, grouped_values)
    counts_df = ranking.value_counts(df, ["group"], "value")

    def compute_quantiles(group: str) -> list[float]:
        return np.quantile(
            [value for name, value in grouped_values if name == group],
            [*quantiles.values()],
        ).tolist()

    expected = [
        (group, *compute_quantiles(group)) for group in ("hot", "alone", "tied")
    ]
    assert_same_rows(
        ranking.exact_quantiles(counts_df, ["group"], "value", quantiles), expected
    )


@pytest.mark.parametrize("short", [100, 2], ids=["in one row", "by doubling"])
def test_chain_traversal_stops_at_missing_successor_or_cycle(spark, short):
    chains = {
        "line": {str(n): str(n + 1) for n in range(7)} | {"7": None},
        "dangling": {"0": "1", "1": "2", "unreached": "0"},
        "loop": {"0": "1", "1": "2", "2": "3", "3": "4", "4": "2"},
        "self": {"0": "0"},
        "no start": {"1": "2", "2": "3", "3": "1"},
    }
    expected = []
    for name, successors in chains.items():
        path = ["0"]
        while successors.get(path[-1]) not in (None, *path):
            path.append(successors[path[-1]])
        expected += [
            (name, step, node, step == len(path)) for step, node in enumerate(path, 1)
        ]

    rows = [
        (name, *edge)
        for name, successors in chains.items()
        for edge in successors.items()
    ]
    edges_df = make_df(
        spark, dict.fromkeys(["chain", "node", "successor"], "string"), rows
    )
    assert_same_rows(graphs.traverse_chains(edges_df, ["chain"], "0", short), expected)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(3).sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(40, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    expected_components = (range(100, 130), range(40, 60), range(1, 4))
    components_df = graphs.connected_components(
        make_df(spark, {"one": "bigint", "other": "bigint"}, edges)
    )
    assert_same_rows(
        components_df,
        [
            (node, component[0])
            for component in expected_components
            for node in component[1:]
        ],
    )


@pytest.mark.parametrize("target", [1.0, 0.95], ids=["exact", "approximate"])
def test_nearest_neighbours_meet_accuracy_target_when_feature_exceeds_tile_size(
    spark, target
):
    rng = np.random.default_rng(4)
    vectors = rng.integers(1, 9, (120, 12)) * (
        rng.random((120, 12)) < [0.9, *[0.2] * 11]
    )
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine_similarities = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    entries = [
        (str(row), str(column), int(vectors[row, column]))
        for row, column in zip(*vectors.nonzero())
    ]

    df = make_df(
        spark, {"id": "string", "feature": "string", "value": "bigint"}, entries
    )
    actual_sums = np.zeros(len(unit_vectors))
    for vector_id, _, neighbour_id, similarity in to_tuples(
        nearest_neighbours(df, 3, target, (1 - target) / 10, tile_size=16)
    ):
        assert similarity == pytest.approx(
            cosine_similarities[int(vector_id), int(neighbour_id)]
        )
        actual_sums[int(vector_id)] += similarity
    optimal_sums = np.sort(cosine_similarities)[:, -3:].sum(axis=1)
    assert np.all(actual_sums <= optimal_sums + 1e-9)
    assert np.mean(actual_sums >= target * optimal_sums - 1e-9) >= target


class TestUpsert:
    COLUMNS = {"id": "string", "day": "date", "value": "int"}
    STORED = [("a", day(1), 1), ("a", day(2), 2), (None, day(2), 3), ("a", None, 4)]

    @pytest.fixture
    def table(self, spark, warehouse):
        table = warehouse.table("values", self.COLUMNS, ["day"])
        table.replace(make_df(spark, self.COLUMNS, self.STORED))
        return table

    def test_matches_null_keys_and_leaves_other_partitions_unchanged(
        self, spark, table
    ):
        source_rows = [(None, day(2), 30), ("a", None, 40), ("b", day(3), 50)]
        files_before = read_visible_files(table.path)
        for _ in range(2):
            merge.upsert(
                table, make_df(spark, self.COLUMNS, source_rows), ["id", "day"]
            )
        assert_same_rows(table.read(), self.STORED[:2] + source_rows)
        assert str(day(1)) not in changed_partitions(
            files_before, read_visible_files(table.path)
        )

    def test_rejects_source_with_duplicate_keys(self, spark, table):
        files_before = read_visible_files(table.path)
        with pytest.raises(merge.DuplicateKeyError, match=str(day(2))):
            merge.upsert(
                table,
                make_df(spark, self.COLUMNS, [(None, day(2), 1), (None, day(2), 2)]),
                ["id", "day"],
            )
        assert read_visible_files(table.path) == files_before

    def test_failed_write_leaves_partitions_unchanged(self, table):
        failing_df = table.read().withColumn(
            "value", F.when(F.col("value") < 3, 0).otherwise(F.raise_error("lost"))
        )
        with pytest.raises(Exception, match="lost"):
            table.replace_partitions(failing_df)
        assert_same_rows(table.read(), self.STORED)
