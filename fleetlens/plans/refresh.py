"""Scheduled refresh: build the eight curated views for one ``as_of`` date and
publish the six typed datasets the reports read.

Views are registered as temporary views for ad-hoc SQL.  Datasets are written
as Parquet, partitioned so that report filters prune files: instance
datasets by collection year and month, cost datasets by billing period.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import backups as B
from fleetlens.operators import costs as O
from fleetlens.operators.inventory import enrich_instances, inventory_view_columns
from fleetlens.operators.maintenance import maintenance_view_columns, with_maintenance
from fleetlens.operators.membership import cluster_membership
from fleetlens.operators.tags import tags_view
from fleetlens.plans.common import resolve
from fleetlens.session import scratch_root
from fleetlens.sources.tables import FleetTables

VIEW_NAMES = {
    "inventory": "rds_inventory_view",
    "backups": "rds_backup_view",
    "maintenance": "rds_maintenance_view",
    "tags": "rds_tags_view",
    "io_optimization": "rds_aurora_io_optimized_view",
    "resource_usage": "resource_view",
    "billing_summary": "summary_view",
    "cost_summary": "rds_cost_summary_view",
}

#: Published datasets and their folder partitioning.
DATASETS = {
    "inventory": ["year", "month"],
    "backups": ["year", "month"],
    "maintenance": ["year", "month"],
    "tags": [],
    "io_optimization": [],
    "cost_summary": ["year", "month"],
}


def build_views(t: FleetTables, as_of: date) -> dict[str, DataFrame]:
    """The eight curated views as lazy DataFrames.

    The three instance views share one set of enriched instance rows (cluster,
    account name, catalog, latest versions, support), persisted so that the
    instance history is scanned and joined once per refresh; call
    :func:`release` when the views are written.
    """
    base = enrich_instances(
        t.instances, t.membership_source, t.organization, t.engine_versions, t.major_versions, as_of
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "inventory": inventory_view_columns(base),
        "backups": B.backup_view_columns(B.with_backup(base, t.instance_snapshots, t.cluster_snapshots)),
        "maintenance": with_maintenance(base, t.maintenance_actions).select(*maintenance_view_columns()),
        "tags": tags_view(t.instances),
        "io_optimization": O.io_optimization(t.billing_items, t.clusters, t.instances, as_of),
        "resource_usage": O.resource_usage(t.billing_items, as_of),
        "billing_summary": O.billing_summary(t.billing_items, as_of),
        "cost_summary": O.cost_summary(t.billing_items, t.account_map, as_of),
        "_shared_rows": base,
    }


def release(views: dict[str, DataFrame]) -> None:
    """Drop the persisted rows shared by the instance views."""
    shared = views.get("_shared_rows")
    if shared is not None:
        shared.unpersist()


def publish_membership(spark: SparkSession, root: str, path: str) -> str:
    """Write cluster membership (derived from all cluster history) as a table.

    Membership ignores dates, so every report would otherwise re-read the whole
    cluster history; with ``FleetTables(..., membership_path=path)`` reports
    read this small table instead.  Rerun it when new cluster runs arrive.
    """
    cluster_membership(FleetTables.of(spark, root).clusters).write.mode("overwrite").parquet(path)
    return path


def register_views(views: dict[str, DataFrame]) -> None:
    for key, df in views.items():
        if key in VIEW_NAMES:
            df.createOrReplaceTempView(VIEW_NAMES[key])


def write_dataset(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Overwrite one dataset; rows are clustered by their partition folders,
    and a large folder is written by several tasks."""
    writer = (df.hint("rebalance", *partitions) if partitions else df).write.mode("overwrite")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


def publish(views: dict[str, DataFrame], out_root: str, parallel: bool = True) -> dict[str, str]:
    """Write the six datasets under ``out_root``; returns their paths.

    The datasets are independent Spark jobs.  With ``parallel`` they are
    submitted together from separate driver threads, so small datasets do not
    leave the cluster idle while a large one finishes; each write is still an
    ordinary distributed job that fails or succeeds on its own.
    """
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in DATASETS}
    if not parallel:
        for name, partitions in DATASETS.items():
            write_dataset(views[name], paths[name], partitions)
        return paths
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        futures = [
            pool.submit(write_dataset, views[name], paths[name], partitions) for name, partitions in DATASETS.items()
        ]
        for future in futures:
            future.result()
    return paths


def refresh_datasets(t: FleetTables, as_of: date, target: str) -> dict[str, str]:
    """Build and register every view and write the six datasets under
    ``target``; returns their paths."""
    views = build_views(t, as_of)
    register_views(views)
    try:
        # fill the shared rows once, before the concurrent writes read them
        views["_shared_rows"].count()
        return publish(views, target)
    finally:
        release(views)


def fleet_refresh(spark: SparkSession, root: str, out_root: str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Refresh every view and dataset; returns one row per dataset with its
    path and row count (counted from the written files)."""
    a, _ = resolve(as_of)
    target = out_root or f"{scratch_root(spark)}/fleet-refresh-{uuid.uuid4().hex}"
    paths = refresh_datasets(FleetTables.of(spark, root), a, target)
    counts = [
        spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), F.col("count").alias("rows"))
        for name, path in paths.items()
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
