"""K-means segmentation of videos by reach, momentum and audience response."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.models.metrics import filter_valid_snapshot_keys
from viewledger.operators.snapshots import filter_latest_date

FEATURES = ("reach", "momentum", "response")
SEGMENTS = 5
CENTRES = {"segment": "int", "centre": "array<double>", "factors": "array<double>"}
_MAX_ITERATIONS = 100
_TOLERANCE = 0.002
_SEED = 1


@dataclass(frozen=True)
class Segmentation:
    """A fitted model: per-feature standardisation factors (0 for a constant feature) and scaled cluster centres."""

    factors: list[float]
    centres: list[list[float]]

    def as_rows(self, spark: SparkSession) -> DataFrame:
        centres = F.lit(self.centres).cast("array<array<double>>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(centres).alias("segment", "centre"),
            F.lit(self.factors).alias("factors"),
        )

    @classmethod
    def from_rows(cls, centres_df: DataFrame) -> "Segmentation":
        rows = centres_df.orderBy("segment").collect()
        return cls(
            rows[0].factors if rows else [0.0] * len(FEATURES),
            [row.centre for row in rows],
        )

    def assign(self, videos: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        point = _scale_features(self.factors)
        distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        distances = distances.cast("array<double>")
        return videos.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )


def build_video_features(metrics: DataFrame) -> DataFrame:
    """Build log-scaled features for each video that has views on the latest date."""
    return (
        filter_latest_date(filter_valid_snapshot_keys(metrics))
        .where(F.col("view_count") > 0)
        .select(
            "video_id",
            F.log1p("view_count").alias("reach"),
            F.log1p("daily_views").alias("momentum"),
            F.log1p(F.greatest("engagement_rate_pct", F.lit(0.0))).alias("response"),
        )
    )


def train(videos: DataFrame, num_segments: int = SEGMENTS) -> Segmentation:
    """Fit k-means to the videos. Segments are numbered by ascending reach to keep them comparable across runs."""
    factors = (
        F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(name)).otherwise(0.0)
        for name in FEATURES
    )
    num_videos, *factors = videos.agg(F.count("*"), *factors).first()
    if not num_videos:
        return Segmentation(factors, [])
    points = videos.select(
        array_to_vector(F.array(*_scale_features(factors))).alias("features")
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=_SEED,
        solver="row",
    ).fit(points)
    return Segmentation(
        factors, sorted(centre.tolist() for centre in model.clusterCenters())
    )


def _scale_features(factors: list[float]) -> list[Column]:
    return [F.col(name) * factor for name, factor in zip(FEATURES, factors)]
