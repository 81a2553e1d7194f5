"""Detect channels that would be conflated in reports grouped by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.graphs import connected_components
from viewledger.operators.joins import join_lookup
from viewledger.operators.snapshots import drop_null_rows
from viewledger.storage import materialize


def identity_groups(channels: DataFrame) -> DataFrame:
    """Group channels into connected components linked by a shared current or historical title.

    Channels that share a title are each linked to its minimum channel id, which avoids pairwise edges.
    """
    titles = materialize(
        drop_null_rows(channels, "channel_id").select("channel_id", "channel_title")
    )
    hubs = (
        drop_null_rows(titles, "channel_title")
        .groupBy("channel_title")
        .agg(F.min("channel_id").alias("hub"))
    )
    edges = join_lookup(titles, hubs, ["channel_title"], "inner").select(
        "channel_id", "hub"
    )
    groups = connected_components(edges).toDF("channel_id", "group_id")
    grouped = titles.join(groups, "channel_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "channel_id")
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("channel_id").alias("group_channels"),
        F.count_distinct("channel_title").alias("group_titles"),
    )
    members = grouped.select("channel_id", "group_id").distinct()
    return join_lookup(members, sizes, ["group_id"]).select(
        "channel_id", "group_id", "group_channels", "group_titles"
    )
