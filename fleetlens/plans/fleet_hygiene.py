"""Whether tags and snapshots are kept as they should be."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import day_date
from fleetlens.operators.inventory import instances_in_window
from fleetlens.plans.common import resolve, with_total
from fleetlens.plans.fleet_changes import INSTANCE
from fleetlens.plans.inventory_reports import scoped_instances
from fleetlens.sources.tables import FleetTables


def tag_compliance(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """How many instances of one day carry each tag key, and in how many spellings.

    Keys and values that differ by case or outer spaces are one; empty ones do
    not count.  The row without key stands for instances without any tag.
    """
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    rows = instances_in_window(scoped_instances(t), d, d, t.day_partitions)
    key, value = F.col("tag.key"), F.col("tag.value")
    # an instance without tags keeps one row without key
    tags = (
        rows.select(*INSTANCE, F.explode_outer("taglist").alias("tag"))
        .select(*INSTANCE, key.alias("key"), value.alias("value"), F.lower(F.trim(key)).alias("tag_key"), F.lower(F.trim(value)).alias("folded"))
        .withColumn("counts", F.coalesce((F.col("tag_key") != "") & (F.col("folded") != ""), F.lit(False)))
    )
    carried = (
        tags.where("counts")
        .groupBy("tag_key")
        .agg(
            F.count_distinct(*INSTANCE).alias("instances"),
            F.count_distinct("key").alias("key_spellings"),
            F.count_distinct("value").alias("value_spellings"),
            F.count_distinct("folded").alias("folded_values"),
        )
    )
    fleet = tags.groupBy(*INSTANCE).agg(F.max("counts").alias("tagged")).agg(
        F.count("*").alias("fleet"), F.count_if(~F.col("tagged")).alias("instances")
    )
    zero = F.lit(0).cast("long")
    bare = fleet.select(
        F.lit(None).cast("string").alias("tag_key"),
        "instances",
        *[zero.alias(c) for c in ("key_spellings", "value_spellings", "folded_values")],
        "fleet",
    )
    sized = with_total(carried, fleet, "fleet").select(*bare.columns).union(bare)
    return sized.select(
        "tag_key",
        "instances",
        F.try_divide(F.col("instances").cast("double"), F.col("fleet")).alias("coverage"),
        "key_spellings",
        "value_spellings",
        "folded_values",
    )


def snapshot_retention(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Number and age of the snapshots that each instance and cluster has on one
    day, and how many automated ones are older than its retention allows."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)

    def kept(snapshots: DataFrame, kind: str, snapshot: str, source: str) -> DataFrame:
        described = F.max(F.struct("collection_date", "snapshottype", "snapshotcreatetime", source))
        return (
            instances_in_window(snapshots, d, d, t.day_partitions)
            .groupBy("accountid", "region", snapshot)
            .agg(described.alias("last"))
            .select(
                F.lit(kind).alias("source_type"),
                "accountid",
                "region",
                F.col(f"last.{source}").alias("source_id"),
                F.coalesce(F.col("last.snapshottype") == "automated", F.lit(False)).alias("automated"),
                F.datediff(F.lit(d), day_date("last.snapshotcreatetime")).alias("age"),
            )
        )

    snapshots = kept(t.instance_snapshots, "instance", "dbsnapshotidentifier", "dbinstanceidentifier").union(
        kept(t.cluster_snapshots, "cluster", "dbclustersnapshotidentifier", "dbclusteridentifier")
    )
    today = instances_in_window(t.instances, d, d, t.day_partitions)

    def retention(kind: str, source: str) -> DataFrame:
        return (
            today.where(F.col(source).isNotNull())
            .groupBy(F.lit(kind).alias("source_type"), "accountid", "region", F.col(source).alias("source_id"))
            .agg(F.max("backupretentionperiod").alias("retention_days"))
        )

    source = ["source_type", "accountid", "region", "source_id"]
    allowed = retention("instance", "dbinstanceidentifier").union(retention("cluster", "dbclusteridentifier"))
    late = F.col("automated") & (F.col("age") > F.col("retention_days"))
    return (
        snapshots.join(allowed, source, "left")
        .groupBy(*source, "retention_days")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if("automated").alias("automated"),
            F.min("age").alias("newest_age_days"),
            F.max("age").alias("oldest_age_days"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("overdue"),
        )
        .select(*source, "snapshots", "automated", "newest_age_days", "oldest_age_days", "retention_days", "overdue")
    )
