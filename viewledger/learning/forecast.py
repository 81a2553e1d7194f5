"""Forecast each video's views for the next day.

A linear model predicts a log-scale correction to the naive forecast (tomorrow equals today). It captures
mean reversion, decay in views with video age, and weekly seasonality. It is fitted with the normal equation
solver in a single pass over the examples. Examples from videos with high recent variance are down-weighted,
so that a few corrupt counters cannot dominate the fit.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.measures import clamp, array_median
from viewledger.models.metrics import age_days, filter_one_day_gains
from viewledger.operators.snapshots import day_range_window
from viewledger.storage import materialize

RIDGE_PENALTY = 0.001
# Below about 20 views per day, count noise masks weekly seasonality.
_HIGH_TRAFFIC_LOG_VIEWS = 3.0
# Variance of log daily views at which an example's weight is 0.5.
_BASELINE_DISPERSION = 0.25
# Training labels are clipped to within a factor of about 20 of the 7-day median.
_MAX_DEVIATION = 3.0
# Cap forecasts so they do not exceed the maximum 64-bit counter value.
_MAX_LOG_VIEWS = 43.6


@dataclass(frozen=True)
class Backtest:
    """A `model` trained on data before the latest date (None if there is none) and the `forecasts` for that date."""

    model: PipelineModel | None
    forecasts: DataFrame

    def errors(self) -> DataFrame:
        """Return one row with the mean absolute log error of the model and of the naive baseline."""

        def mean_absolute_log_error(prediction_col: str) -> Column:
            return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("actual_views")))

        return self.forecasts.agg(
            F.count("*").alias("videos"),
            mean_absolute_log_error("predicted_views").alias("model_error"),
            mean_absolute_log_error("previous_views").alias("baseline_error"),
        )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, using only data available at the end of each snapshot date."""
    log_views = F.log1p("gain")

    def over_trailing_days(aggregate: Column, days: int) -> Column:
        return aggregate.over(
            day_range_window("video_id", "snapshot_date", 1 - days, 0)
        )

    mean_7d = over_trailing_days(F.avg(log_views), 7)
    traffic_factor = (
        F.least(mean_7d, F.lit(_HIGH_TRAFFIC_LOG_VIEWS)) / _HIGH_TRAFFIC_LOG_VIEWS
    )
    age = F.greatest(age_days(), F.lit(0))
    return {
        "busy": traffic_factor,
        "to_3_day_mean": over_trailing_days(F.avg(log_views), 3) - log_views,
        "to_7_day_mean": mean_7d - log_views,
        "to_14_day_mean": over_trailing_days(F.avg(log_views), 14) - log_views,
        "to_7_day_median": array_median(
            over_trailing_days(F.collect_list(log_views), 7)
        )
        - log_views,
        "youth": F.when(age_days().isNull(), 0.0).otherwise(traffic_factor / (age + 1)),
        "youth_and_slope": F.when(age_days().isNull(), 0.0).otherwise(
            (mean_7d - log_views) / F.sqrt(age + 1)
        ),
        **{
            f"weekday_{day}": F.when(
                F.weekday("snapshot_date") == day, traffic_factor
            ).otherwise(0.0)
            for day in range(7)
        },
    }


def build_examples(metrics: DataFrame) -> DataFrame:
    """Build one row per video and forecast date, with features from earlier days and `actual_views` if known."""
    next_day_views = F.max("gain").over(
        day_range_window("video_id", "snapshot_date", 1, 1)
    )
    rolling_variance = F.var_pop(F.log1p("gain")).over(
        day_range_window("video_id", "snapshot_date", -13, 0)
    )
    return filter_one_day_gains(metrics).select(
        "video_id",
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
        F.col("gain").alias("previous_views"),
        next_day_views.alias("actual_views"),
        (1 / (1 + rolling_variance / _BASELINE_DISPERSION)).alias("weight"),
        *(feature.alias(name) for name, feature in _feature_columns().items()),
    )


def train(examples_df: DataFrame) -> PipelineModel | None:
    """Fit the model on the labelled examples, or return None if there are none."""
    labelled_df = examples_df.where(F.col("actual_views").isNotNull())
    if labelled_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        LinearRegression(
            labelCol="change",
            weightCol="weight",
            solver="normal",
            regParam=RIDGE_PENALTY,
        ),
    ]
    log_change = F.log1p("actual_views") - F.log1p("previous_views")
    median_offset = F.col("to_7_day_median")
    clipped_deviation = clamp(
        log_change - median_offset, -_MAX_DEVIATION, _MAX_DEVIATION
    )
    return Pipeline(stages=stages).fit(
        labelled_df.withColumn("change", median_offset + clipped_deviation)
    )


def predict(model: PipelineModel | None, examples_df: DataFrame) -> DataFrame:
    """Predict views for each example, falling back to the naive forecast if `model` is None."""
    scored_df = (
        model.transform(examples_df)
        if model
        else examples_df.withColumn("prediction", F.lit(0.0))
    )
    log_views = clamp(
        F.log1p("previous_views") + F.col("prediction"), 0.0, _MAX_LOG_VIEWS
    )
    return scored_df.select(
        "video_id",
        "snapshot_date",
        "previous_views",
        "actual_views",
        F.expm1(log_views).alias("predicted_views"),
    )


def backtest(metrics: DataFrame) -> Backtest:
    """Hold out the latest date with a one-day view gain, train on earlier dates and forecast the holdout."""
    examples_df = materialize(build_examples(metrics))
    test_date: date | None = examples_df.agg(
        F.date_sub(F.max("snapshot_date"), 1)
    ).first()[0]
    snapshot_date = F.col("snapshot_date")
    test_date_lit = F.lit(test_date).cast("date")
    model = train(examples_df.where(snapshot_date < test_date_lit))
    return Backtest(
        model,
        predict(
            model,
            examples_df.where(
                (snapshot_date == test_date_lit) & F.col("actual_views").isNotNull()
            ),
        ),
    )
