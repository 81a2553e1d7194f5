"""Compute the fact table that daily incremental merges would produce, without running each merge."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.models.marts import build_fact
from viewledger.models.metrics import with_engagement_rate
from viewledger.models.staging import LOAD_ORDER
from viewledger.operators.merge import LOOKBACK_DAYS
from viewledger.operators.snapshots import latest_per_key, with_gains
from viewledger.schemas import COUNTERS, GAINS, SNAPSHOT_KEY
from viewledger.storage import materialize

# Each version explodes into about five rows, which a single task sorts several times.
VERSIONS_PER_TASK = 100_000


def replay_daily_merges(
    typed: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the fact table after one merge per ingestion date, with `inserted_on` and `changed_on` for each row.

    A run merges only the dates in its lookback window, and a date that leaves the window never re-enters it.
    Each snapshot version is therefore exploded across the few runs that merge it, and per-video window functions
    compute the gains for all runs at once. This takes two shuffles regardless of how many days are replayed.
    """
    with_run_date = typed.withColumn("run_date", F.col("ingested_at").cast("date"))
    versions = materialize(
        latest_per_key(with_run_date, [*SNAPSHOT_KEY, "run_date"], LOAD_ORDER).select(
            *SNAPSHOT_KEY, "run_date", "channel_id", *COUNTERS
        )
    )
    run_stats = (
        versions.groupBy("run_date")
        .agg(F.max("snapshot_date"), F.count("*"))
        .orderBy("run_date")
        .collect()
    )
    run_dates = F.lit([row[0] for row in run_stats]).cast("array<date>")
    watermarks = F.lit(_watermarks_before_runs([row[1] for row in run_stats])).cast(
        "array<date>"
    )

    def is_within_lookback(watermark: Column) -> Column:
        return watermark.isNull() | (
            F.col("snapshot_date") >= F.date_sub(watermark, lookback_days)
        )

    with_run_bounds = versions.withColumns(
        {
            "arrival": F.array_position(run_dates, F.col("run_date")).cast("int"),
            "last_open": F.size(F.filter(watermarks, is_within_lookback)),
        }
    )
    min_partitions = sum(row[2] for row in run_stats) // VERSIONS_PER_TASK + 1
    repartitioned = with_run_bounds.repartition(
        max(min_partitions, typed.sparkSession.sparkContext.defaultParallelism),
        "video_id",
    )
    fact_by_run = build_fact(_metrics_by_run(repartitioned), "run").withColumn(
        "row", F.struct(*schemas.FACT)
    )
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("run")
    return (
        fact_by_run.withColumn(
            "changed", ~F.col("row").eqNullSafe(F.lag("row").over(snapshot_window))
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max_by("row", "run").alias("row"),
            F.element_at(run_dates, F.min("run")).alias("inserted_on"),
            F.element_at(
                run_dates, F.max(F.when(F.col("changed"), F.col("run")))
            ).alias("changed_on"),
        )
        .select("row.*", "inserted_on", "changed_on")
    )


def _watermarks_before_runs(run_max_dates: list[date | None]) -> list[date | None]:
    """Return the fact table's latest date before each run. A run always merges the latest date in its input."""
    watermarks, watermark = [], None
    for max_date in run_max_dates:
        watermarks.append(watermark)
        watermark = max(filter(None, (watermark, max_date)), default=None)
    return watermarks


def _metrics_by_run(versions: DataFrame) -> DataFrame:
    """Compute the metrics that each run merges.

    A version is open (eligible for merging) from its arrival until it is superseded or leaves the lookback window.
    It also gets one closed row; from that run onward it can only serve as the previous snapshot of a later date.
    """
    next_arrival = F.lead("arrival").over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy("arrival")
    )
    open_until = F.least(next_arrival - 1, "last_open")
    open_runs = F.when(
        F.col("arrival") <= open_until, F.sequence("arrival", open_until)
    ).otherwise(F.array())
    runs = F.array_append(open_runs, F.greatest("arrival", F.col("last_open") + 1))
    exploded = (
        versions.withColumn("runs", runs)
        .withColumn("run", F.explode("runs"))
        .withColumn("is_open", F.col("run") <= F.col("last_open"))
        .where(F.col("is_open") | F.col("snapshot_date").isNotNull())
    )

    snapshot = F.struct("snapshot_date", "arrival", *COUNTERS)
    run_window = Window.partitionBy("video_id", "run", "is_open").orderBy(
        F.asc_nulls_last("snapshot_date")
    )
    latest_closed = F.max(F.when(~F.col("is_open"), snapshot)).over(
        Window.partitionBy("video_id").orderBy("run")
    )
    lagged = (
        exploded.withColumn(
            "previous", F.coalesce(F.lag(snapshot).over(run_window), latest_closed)
        )
        .where("is_open")
        .withColumns({f"previous_{name}": F.col("previous")[name] for name in COUNTERS})
    )
    return with_engagement_rate(with_gains(lagged, dict(zip(GAINS, COUNTERS))))
