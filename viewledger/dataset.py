"""Read a folder of exported Parquet tables and derive the model layers from it on demand."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from viewledger import schemas
from viewledger.models import marts, staging
from viewledger.models.metrics import daily_metrics
from viewledger.schemas import Columns, to_ddl
from viewledger.session import cap_partition_sizes, configure
from viewledger.sources.roster import parse_roster_entries
from viewledger.sources.service import RecordedService


class Dataset:
    """Read-only access to `<folder>/<table>.parquet`. All DataFrames are lazy and nothing is persisted."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = cap_partition_sizes(configure(spark))
        self.folder = data_dir

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path(table))

    @cached_property
    def raw(self) -> DataFrame:
        return self._read("raw_videos", schemas.RAW)

    @cached_property
    def landed_files(self) -> DataFrame:
        return self._read("landed_files", schemas.LANDED_FILES)

    @cached_property
    def video_records(self) -> DataFrame:
        return self._read("video_records", schemas.RECORD)

    @cached_property
    def roster_files(self) -> DataFrame:
        return self._read("roster_files", schemas.ROSTER_FILES)

    @cached_property
    def channel_calls(self) -> DataFrame:
        return self._read("channel_responses", schemas.CHANNEL_CALLS)

    @cached_property
    def playlist_calls(self) -> DataFrame:
        return self._read("playlist_responses", schemas.PLAYLIST_CALLS)

    @cached_property
    def video_calls(self) -> DataFrame:
        return self._read("video_responses", schemas.VIDEO_CALLS)

    @cached_property
    def service(self) -> RecordedService:
        return RecordedService(
            self.channel_calls, self.playlist_calls, self.video_calls
        )

    @cached_property
    def roster(self) -> DataFrame:
        return parse_roster_entries(self.roster_files)

    @cached_property
    def staged(self) -> DataFrame:
        """The full staging model."""
        return staging.build_staging(self.raw)

    @cached_property
    def observations(self) -> DataFrame:
        """All parseable raw rows as typed columns, excluding topic categories."""
        return staging.parse_raw_rows(self.raw, topics=False)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Observations deduplicated to one row per video and day."""
        return staging.deduplicate_snapshots(self.observations)

    @cached_property
    def metrics(self) -> DataFrame:
        return daily_metrics(self.snapshots)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.build_fact(self.metrics)

    @cached_property
    def dim_videos(self) -> DataFrame:
        return marts.build_video_dimension(self.snapshots)

    @cached_property
    def dim_channels(self) -> DataFrame:
        return marts.build_channel_dimension(self.snapshots)
