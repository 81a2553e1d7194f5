"""Train and score models on a folder of exported tables. Models and evaluation results are saved under `root`."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.dataset import Dataset
from viewledger.learning import inflation, jobs
from viewledger.warehouse import Warehouse


def next_day_views_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return predicted and actual views for the latest date, using a model trained on earlier dates."""
    return jobs.train_forecast(Warehouse(spark, root), Dataset(spark, data_dir).metrics)


def video_topic_classifier(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each video's topic label from the rosters and its predicted topic."""
    dataset = Dataset(spark, data_dir)
    return jobs.train_topics(Warehouse(spark, root), dataset.staged, dataset.roster)


def video_performance_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each viewed video's reach, momentum and engagement, and its assignment to one of five segments."""
    return jobs.train_segments(Warehouse(spark, root), Dataset(spark, data_dir).metrics)


def inflated_view_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view inflation score and supporting metrics."""
    return inflation.inflation_scores(Dataset(spark, data_dir).snapshots)
