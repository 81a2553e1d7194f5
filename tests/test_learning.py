"""Tests for the ML models on synthetic videos with known behaviour and on held-out rows of the exported tables."""

import math
import random
import statistics

import numpy as np
import pytest

from tests.frames import assert_same_rows, export_tables, make_df, to_tuples
from tests.samples import make_edge_case_history, day, make_on_time_rows, make_record
from viewledger import schemas
from viewledger.learning import inflation, jobs, queries
from viewledger.models.metrics import daily_metrics
from viewledger.models.staging import build_staging
from viewledger.storage import materialize


def staged(spark, records: list[dict], *extra_raw_rows: tuple):
    return materialize(
        build_staging(
            make_df(spark, schemas.RAW, [*make_on_time_rows(*records), *extra_raw_rows])
        )
    )


def make_noisy_videos(last_day_multiplier: int = 1) -> list[dict]:
    """Generate 16 days of records whose daily views vary randomly around a per-video baseline."""
    rng, records = random.Random(5), []
    for video_index in range(150):
        baseline, views = 10 ** rng.uniform(2, 4), 1
        for day_number in range(20, 36):
            views += int(baseline * rng.lognormvariate(0, 0.4)) * (
                last_day_multiplier if day_number == 35 else 1
            )
            records.append(make_record(f"v{video_index}", day_number, views))
    return records


def test_forecast_beats_naive_baseline_without_test_data_leakage(spark, warehouse):
    def train_and_predict(last_day_multiplier: int):
        metrics_df = daily_metrics(
            staged(
                spark, make_noisy_videos(last_day_multiplier), *make_edge_case_history()
            )
        )
        return metrics_df, to_tuples(
            jobs.train_forecast(warehouse, metrics_df),
            "video_id",
            "snapshot_date",
            "predicted_views",
        )

    _, perturbed_predictions = train_and_predict(50)
    metrics_df, predictions = train_and_predict(1)

    assert_same_rows(predictions, perturbed_predictions)
    evaluation = spark.read.parquet(
        f"{warehouse.folder.path}/{jobs.FORECAST}_evaluation"
    ).first()
    assert evaluation.videos == 150
    assert evaluation.model_error < 0.9 * evaluation.baseline_error
    next_day_forecast = to_tuples(
        jobs.score_forecast(warehouse, metrics_df), "snapshot_date", "predicted_views"
    )
    assert [
        (snapshot_date, 0 < views < math.inf)
        for snapshot_date, views in next_day_forecast
    ] == [(day(36), True)] * 150


def test_topic_classifier_generalizes_to_unseen_channels(spark, warehouse):
    rng = random.Random(2)
    records = []
    roster_rows = []
    words_by_topic = {
        "food": ["Soup", "oven", "salt"],
        "music": ["choir", "Drum", "ノート"],
        "sport": ["goal", "race", "Ski"],
    }
    for channel in range(45):
        topic = list(words_by_topic)[channel % 3]
        roster_rows.append(
            (f"{topic}{channel}", "Name", topic if channel < 39 else None)
        )
        for video_index in range(6):
            text_fields = {
                "title": f"The best {rng.choice(words_by_topic[topic])}!",
                "description": rng.choice([None, "Hi"]),
            }
            records.append(
                make_record(
                    f"{channel}-{video_index}",
                    1,
                    1,
                    channel_id=f"{topic}{channel}",
                    **text_fields,
                )
            )
    videos_df = staged(spark, records, *make_edge_case_history())
    roster_df = make_df(
        spark, dict.fromkeys(["channel_id", "name", "topic"], "string"), roster_rows
    )

    predictions = to_tuples(jobs.train_topics(warehouse, videos_df, roster_df))

    roster_predictions = [
        (channel, split, topic)
        for _, channel, _, split, topic in predictions
        if channel.startswith(tuple(words_by_topic))
    ]
    assert {split for _, split, _ in roster_predictions} == {
        "train",
        "test",
        "unlabelled",
    }
    assert all(channel.startswith(topic) for channel, _, topic in roster_predictions)
    assert {row[-1] for row in predictions} == set(words_by_topic)
    assert_same_rows(jobs.score_topics(warehouse, videos_df, roster_df), predictions)


def test_segmentation_recovers_five_well_separated_clusters(spark, warehouse):
    rng, records = random.Random(4), []
    cluster_profiles = [
        (10**3, 0, 0.2),
        (10**4, 0.5, 0.001),
        (10**6, 0, 0.001),
        (10**7, 0.5, 0.2),
        (10**9, 0.001, 0.01),
    ]
    for cluster, (reach, growth, like_rate) in enumerate(cluster_profiles):
        for video_index in range(45):
            views = int(reach * rng.uniform(0.9, 1.1))
            records.append(
                make_record(f"{cluster}-{video_index}", 1, views - int(views * growth))
            )
            records.append(
                make_record(
                    f"{cluster}-{video_index}", 2, views, int(views * like_rate)
                )
            )
    metrics_df = daily_metrics(
        staged(
            spark,
            [
                *records,
                make_record("hidden", 2, 0),
                make_record(None, 2, 5),
                make_record("gone", 1, 5),
            ],
        )
    )

    assignments = to_tuples(jobs.train_segments(warehouse, metrics_df))

    assert len(assignments) == 225
    assert {(video_id[0], segment) for video_id, *_, segment in assignments} == {
        (str(cluster), cluster) for cluster in range(5)
    }
    assert_same_rows(jobs.score_segments(warehouse, metrics_df), assignments)


def test_inflation_flags_low_engagement_and_purged_spikes_but_not_viral_spikes(spark):
    def make_series(
        video_id: str,
        spike_views: int = 0,
        spike_likes: int = 0,
        purged_views: int = 0,
        hidden_day: int = 0,
        like_multiplier: int = 1,
    ):
        for day_number in range(1, 21):
            views = (
                200 * day_number
                + spike_views * (day_number >= 8)
                - purged_views * (day_number >= 12)
            )
            yield make_record(
                video_id,
                day_number,
                views * (day_number != hidden_day),
                like_multiplier * (10 * day_number + spike_likes * (day_number >= 8)),
            )

    records = [
        *make_series("steady"),
        *make_series("viral", spike_views=20_000, spike_likes=1_000),
        *make_series("counter hidden for a day", hidden_day=9),
        *(
            row
            for row in make_series("missed a week")
            if not "2026-09-05" < row["snapshot_date"] < "2026-09-13"
        ),
        *make_series("silent", spike_views=20_000),
        *make_series(
            "purged, likes hidden",
            spike_views=20_000,
            purged_views=20_000,
            like_multiplier=0,
        ),
    ]
    scores_df = inflation.inflation_scores(staged(spark, records))
    assert {
        video_id: suspect_date
        for video_id, suspect_date in to_tuples(
            scores_df, "video_id", "first_suspect_date"
        )
    } == {
        **dict.fromkeys(
            ["steady", "viral", "counter hidden for a day", "missed a week"]
        ),
        **dict.fromkeys(["silent", "purged, likes hidden"], day(8)),
    }


@pytest.mark.parametrize("days", [0, 3])
def test_models_return_fallback_results_on_insufficient_data(spark, tmp_path, days):
    tables = export_tables(
        tmp_path,
        raw_videos=make_on_time_rows(
            *(make_record("a", n + 1, 10 * n + 1) for n in range(days))
        ),
    )
    expected_count = min(days, 1)
    assert_same_rows(
        queries.next_day_views_forecast(spark, tables).select("predicted_views"),
        [(10.0,)] * expected_count,
    )
    assert (
        to_tuples(queries.video_topic_classifier(spark, tables), "predicted_topic")
        == [(None,)] * expected_count
    )
    assert (
        to_tuples(queries.video_performance_segments(spark, tables), "segment")
        == [(0,)] * expected_count
    )
    assert (
        to_tuples(queries.inflated_view_detection(spark, tables), "score")
        == [(0.0,)] * expected_count
    )


class TestOnExportedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, data_root) -> str:
        return str(data_root / "sf0.1")

    def test_forecast_beats_previous_day_baseline(self, spark, tables):
        forecast_df = queries.next_day_views_forecast(spark, tables)
        actual, baseline, predicted = np.log1p(
            to_tuples(forecast_df, "actual_views", "previous_views", "predicted_views")
        ).T
        assert (
            np.abs(predicted - actual).mean() <= 0.97 * np.abs(baseline - actual).mean()
        )

    def test_classifier_beats_majority_class_baseline(self, spark, tables):
        rows = to_tuples(
            queries.video_topic_classifier(spark, tables),
            "split",
            "roster_topic",
            "predicted_topic",
        )
        majority_topic = statistics.mode(
            topic for split, topic, _ in rows if split == "train"
        )
        errors = np.array(
            [
                (topic != predicted, topic != majority_topic)
                for split, topic, predicted in rows
                if split == "test"
            ]
        )
        assert errors[:, 0].sum() <= 0.7 * errors[:, 1].sum()

    def test_segments_converge_with_lower_inertia_than_reach_quintiles(
        self, spark, tables
    ):
        rows = np.array(
            to_tuples(
                queries.video_performance_segments(spark, tables).drop("video_id")
            )
        )
        points = rows[:, :3] / rows[:, :3].std(axis=0)
        labels = rows[:, 3]
        clusters = [points[labels == label] for label in range(5)]
        reach_quintiles = np.array_split(points[np.argsort(points[:, 0])], 5)
        nearest_centroid = np.argmin(
            [
                ((points - cluster.mean(axis=0)) ** 2).sum(axis=1)
                for cluster in clusters
            ],
            axis=0,
        )

        def compute_inertia(groups: list[np.ndarray]) -> float:
            return sum(len(group) * group.var(axis=0).sum() for group in groups)

        assert (nearest_centroid == labels).mean() >= 0.98
        assert compute_inertia(clusters) < compute_inertia(reach_quintiles)
