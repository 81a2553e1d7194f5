"""Train models, save them to the warehouse and use them to score new data.

Each training run adds a version under `models/<name>`, and scoring uses the latest. Versions are published with
a single rename, so a failed run leaves the previous model in use. The `<name>_evaluation` table stores the
latest results on the holdout set.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from viewledger.concurrency import run_concurrently
from viewledger.functions.times import to_micros, utc_now
from viewledger.learning import forecast, segments, topics
from viewledger.operators.snapshots import filter_latest_date
from viewledger.storage import Table, materialize
from viewledger.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST = "next_day_views"
TOPICS = "video_topics"
SEGMENTS = "video_segments"


def train_forecast(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Train on all but the latest date, save the model and its error against the baseline, and return holdout forecasts."""
    backtest_result = forecast.backtest(metrics)
    _save_model(warehouse, FORECAST, backtest_result.model, backtest_result.errors())
    return backtest_result.forecasts


def score_forecast(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Forecast next-day views for every video with a one-day view gain on the latest date."""
    return forecast.predict(
        _load_model(warehouse, FORECAST),
        filter_latest_date(forecast.build_examples(metrics)),
    ).drop("actual_views")


def train_topics(
    warehouse: Warehouse, staged: DataFrame, roster: DataFrame
) -> DataFrame:
    """Train a topic classifier, save it with its accuracy, and return each video with its predicted topic."""
    examples_df = materialize(topics.examples(staged, roster))
    model = topics.train(examples_df)
    predictions_df = topics.predict(model, examples_df)
    _save_model(warehouse, TOPICS, model, topics.evaluate_accuracy(predictions_df))
    return predictions_df


def score_topics(
    warehouse: Warehouse, staged: DataFrame, roster: DataFrame
) -> DataFrame:
    """Predict each video's topic with the saved classifier."""
    return topics.predict(
        _load_model(warehouse, TOPICS), topics.examples(staged, roster)
    )


def train_segments(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Fit and save the segment centroids and feature scaling, and return each viewed video with its segment."""
    features_df = materialize(segments.build_video_features(metrics))
    segmentation = segments.train(features_df)
    _save_version(
        warehouse, SEGMENTS, segmentation.as_rows(warehouse.spark).write.parquet
    )
    return segmentation.assign(features_df)


def score_segments(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Assign each viewed video to the saved segment with the nearest centroid."""
    centroids_df = Table(
        warehouse.spark, _latest_version_path(warehouse, SEGMENTS), segments.CENTRES
    ).read()
    return segments.Segmentation.from_rows(centroids_df).assign(
        segments.build_video_features(metrics)
    )


def _save_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel | None,
    evaluation_df: DataFrame,
) -> None:
    jobs = [partial(warehouse.store, f"{name}_evaluation", evaluation_df)]
    if model is not None:
        jobs.append(partial(_save_version, warehouse, name, model.save))
    saved_evaluation_df, *_ = run_concurrently(warehouse.spark, *jobs)
    log.info(
        "Evaluation of %s: %s",
        name,
        [row.asDict() for row in saved_evaluation_df.collect()],
    )


def _load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(_latest_version_path(warehouse, name))


def _save_version(warehouse: Warehouse, name: str, save: Callable[[str], None]) -> None:
    folder = warehouse.folder
    with folder.temporary("_pending") as temp_dir:
        save(f"{folder.path}/{temp_dir}/model")
        folder.make(f"models/{name}")
        folder.move(f"{temp_dir}/model", f"models/{name}/{to_micros(utc_now())}")


def _latest_version_path(warehouse: Warehouse, name: str) -> str:
    versions = warehouse.folder.matching(f"models/{name}/[0-9]*")
    if not versions:
        raise FileNotFoundError(
            f"{warehouse.folder.path} has no model {name}; train it first"
        )
    return f"{warehouse.folder.path}/models/{name}/{max(versions, key=int)}"
