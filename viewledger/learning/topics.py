"""Topic classifier trained on video text and roster topics, to label channels that no editor has classified.

The model is naive Bayes on hashed terms and categories, so it trains in one pass and its size does not depend
on the vocabulary. The train/test split is by channel to avoid leakage: a channel's videos resemble each other
more than they resemble other videos on the same topic.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import join_lookup
from viewledger.reports.subjects import categories, latest_versions, terms
from viewledger.sources.roster import deduplicate_roster_channels

NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 1.0
# A channel is in the test set if the MD5 of its id starts with one of these digits (about 25% of channels).
TEST_DIGITS = ("0", "1", "2", "3")


def examples(staged: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per video with its `tokens`, its channel's `roster_topic` and its `split`."""
    videos = latest_versions(
        staged, "video_title", "video_description", "topic_categories"
    )
    topics = deduplicate_roster_channels(roster).select(
        "channel_id", F.col("topic").alias("roster_topic")
    )
    split = (
        F.when(F.col("roster_topic").isNull(), "unlabelled")
        .when(F.left(F.md5("channel_id"), F.lit(1)).isin(*TEST_DIGITS), "test")
        .otherwise("train")
    )
    words = terms(F.concat_ws(" ", "video_title", "video_description"))
    tokens = F.concat(words, F.coalesce(categories(), F.array()))
    return join_lookup(videos, topics, ["channel_id"]).select(
        "video_id",
        "channel_id",
        "roster_topic",
        split.alias("split"),
        tokens.alias("tokens"),
    )


def train(examples_df: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the 'train' split, or return None if that split is empty."""
    train_df = examples_df.where(F.col("split") == "train")
    if train_df.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="roster_topic", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="evidence", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def predict(model: PipelineModel | None, examples_df: DataFrame) -> DataFrame:
    """Predict a topic for every row. `predicted_topic` is null if there is no model."""
    scored = (
        model.transform(examples_df)
        if model
        else examples_df.withColumn("predicted_topic", F.lit(None).cast("string"))
    )
    return scored.select(
        "video_id", "channel_id", "roster_topic", "split", "predicted_topic"
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the video count and accuracy for the 'train' and 'test' splits."""
    is_correct = F.col("predicted_topic").eqNullSafe(F.col("roster_topic")).cast("int")
    return (
        predictions.where(F.col("split") != "unlabelled")
        .groupBy("split")
        .agg(F.count("*").alias("videos"), F.avg(is_correct).alias("accuracy"))
    )
