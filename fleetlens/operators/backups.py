"""Backup operators: latest snapshot per day and backup freshness.

A stand-alone instance is covered by its own newest snapshot of the
collection day; a cluster member only by its cluster's newest snapshot of that
day.  Both lookups are done with one join on a unified snapshot key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import day_date, day_text, parse_instant
from fleetlens.operators.catalog import catalog_entries, latest_major_versions, latest_minor_versions
from fleetlens.operators.inventory import PARTITION_COLUMNS, instances_in_window, with_account_name
from fleetlens.operators.membership import cluster_membership, with_cluster

#: Snapshot columns carried from the chosen snapshot, with the names the
#: backup view uses.  Instance and cluster snapshots are mapped onto them.
SNAPSHOT_FIELDS = [
    "snapshot_id",
    "snapshot_arn",
    "snapshotcreatetime",
    "status",
    "vpcid",
    "snapshottype",
    "encrypted",
    "originalsnapshotcreatetime",
    "snapshottarget",
    "snapshot_region",
]


def _newest_per_group(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the newest snapshot per group with a max over a struct.

    The struct orders by (has a parsable time, time, snapshot id, ARN, ...),
    so unparsable or NULL times rank last and ties go to the greatest id, then
    ARN.  Unlike a window this aggregates map-side before the shuffle, so a
    group with many listings costs one partial row per task.
    """
    best = F.max(
        F.struct(
            F.col("ts").isNotNull().alias("has_ts"),
            F.col("ts"),
            *[F.col(c) for c in SNAPSHOT_FIELDS],
        )
    ).alias("best")
    fields = [c for c in SNAPSHOT_FIELDS if c not in keys]
    return snapshots.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in fields])


def _instance_snapshot_fields(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "accountid",
        F.col("dbinstanceidentifier").alias("owner"),
        day_text("collection_date").alias("cday"),
        parse_instant("snapshotcreatetime").alias("ts"),
        F.col("dbsnapshotidentifier").alias("snapshot_id"),
        F.col("dbsnapshotarn").alias("snapshot_arn"),
        "snapshotcreatetime",
        "status",
        "vpcid",
        "snapshottype",
        "encrypted",
        "originalsnapshotcreatetime",
        "snapshottarget",
        F.col("region").alias("snapshot_region"),
    )


def _cluster_snapshot_fields(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "accountid",
        F.col("dbclusteridentifier").alias("owner"),
        day_text("collection_date").alias("cday"),
        parse_instant("snapshotcreatetime").alias("ts"),
        F.col("dbclustersnapshotidentifier").alias("snapshot_id"),
        F.col("dbclustersnapshotarn").alias("snapshot_arn"),
        "snapshotcreatetime",
        "status",
        "vpcid",
        "snapshottype",
        F.col("storageencrypted").alias("encrypted"),
        F.lit(None).cast("string").alias("originalsnapshotcreatetime"),
        F.lit(None).cast("string").alias("snapshottarget"),
        F.col("region").alias("snapshot_region"),
    )


def _window(df: DataFrame, first: date | None, last: date | None, partition_days: bool = False) -> DataFrame:
    return instances_in_window(df, first, last, partition_days)


def latest_instance_snapshot(snapshots: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Newest instance snapshot per account, instance name and collection day.

    Region is not part of the group: same-named instances in two regions of
    one account share the result.
    """
    newest = _newest_per_group(
        _instance_snapshot_fields(_window(snapshots, first, last)), ["accountid", "owner", "cday"]
    )
    return newest.select(
        "accountid",
        F.col("owner").alias("dbinstanceidentifier"),
        F.col("cday").try_cast("date").alias("collection_day"),
        F.col("snapshot_id").alias("dbsnapshotidentifier"),
        F.col("snapshot_arn").alias("dbsnapshotarn"),
        "snapshotcreatetime",
        F.col("snapshot_region").alias("region"),
        "status",
    )


def latest_cluster_snapshot(snapshots: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Newest cluster snapshot per account, cluster and collection day."""
    newest = _newest_per_group(
        _cluster_snapshot_fields(_window(snapshots, first, last)), ["accountid", "owner", "cday"]
    )
    return newest.select(
        "accountid",
        F.col("owner").alias("dbclusteridentifier"),
        F.col("cday").try_cast("date").alias("collection_day"),
        F.col("snapshot_id").alias("dbclustersnapshotidentifier"),
        F.col("snapshot_arn").alias("dbclustersnapshotarn"),
        "snapshotcreatetime",
        "status",
        F.col("encrypted").alias("storageencrypted"),
    )


def latest_snapshots(
    instance_snapshots: DataFrame,
    cluster_snapshots: DataFrame,
    first: date | None = None,
    last: date | None = None,
    partition_days: bool = False,
    match_region: bool = False,
) -> DataFrame:
    """Newest snapshot per (accountid, kind, owner, day) for both kinds; with
    ``match_region`` per region as well (``snapshot_region``)."""
    keys = ["accountid", "owner", "cday"] + (["snapshot_region"] if match_region else [])
    inst = _newest_per_group(
        _instance_snapshot_fields(_window(instance_snapshots, first, last, partition_days)), keys
    ).withColumn("kind", F.lit("instance"))
    clus = _newest_per_group(
        _cluster_snapshot_fields(_window(cluster_snapshots, first, last, partition_days)), keys
    ).withColumn("kind", F.lit("cluster"))
    return inst.unionByName(clus)


def fresh_flag(snapshot: str) -> Column:
    """1 when the row has a snapshot that was at most one calendar day old on
    its collection day, else 0."""
    age = F.datediff(day_date("collection_date"), day_date("snapshotcreatetime"))
    return F.when(F.col(snapshot).isNotNull() & F.coalesce(age <= 1, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def with_backup(
    rows: DataFrame,
    instance_snapshots: DataFrame,
    cluster_snapshots: DataFrame,
    first: date | None = None,
    last: date | None = None,
    partition_days: bool = False,
    match_region: bool = False,
) -> DataFrame:
    """Attach the chosen snapshot and the ``fresh`` flag to membership-joined
    instance rows.  Snapshots are matched on account, owner and day - not on
    region, so same-named instances in two regions share one - unless
    ``match_region``.

    ``fresh`` is 1 when a snapshot exists and the collection day minus the
    snapshot's day (first 10 characters of each) is at most one calendar day;
    future snapshots count as fresh.
    """
    keyed = rows.withColumns(
        {
            "cday": day_text("collection_date"),
            "kind": F.when(F.col("dbclusteridentifier").isNull(), F.lit("instance")).otherwise(F.lit("cluster")),
            "owner": F.coalesce(F.col("dbclusteridentifier"), F.col("dbinstanceidentifier")),
        }
    )
    snaps = latest_snapshots(instance_snapshots, cluster_snapshots, first, last, partition_days, match_region)
    if match_region:
        keyed = keyed.withColumn("snapshot_region", F.col("region"))
        joined = keyed.join(snaps, ["accountid", "kind", "owner", "cday", "snapshot_region"], "left")
    else:
        joined = keyed.join(snaps, ["accountid", "kind", "owner", "cday"], "left")
    return joined.withColumn("fresh", fresh_flag("snapshot_id")).drop("kind", "owner")


def instance_backup_freshness(
    instances: DataFrame,
    clusters: DataFrame,
    instance_snapshots: DataFrame,
    cluster_snapshots: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Every instance collection row with its latest same-day backup."""
    rows = with_cluster(instances_in_window(instances, first, last), cluster_membership(clusters))
    rows = with_backup(rows, instance_snapshots, cluster_snapshots, first, last)
    return rows.select(
        "accountid",
        "region",
        "dbinstanceidentifier",
        "collection_date",
        "dbclusteridentifier",
        "snapshot_id",
        "snapshotcreatetime",
        "fresh",
    )


def backup_rows(
    instances: DataFrame,
    clusters: DataFrame,
    instance_snapshots: DataFrame,
    cluster_snapshots: DataFrame,
    organization: DataFrame,
    engine_versions: DataFrame,
    first: date | None = None,
    last: date | None = None,
    partition_days: bool = False,
) -> DataFrame:
    """Backup rows: freshness rows copied per organization match and per
    distinct catalog match, with ``collection_day`` as a date.

    Rows keep every instance column, the membership cluster, the chosen
    snapshot fields, ``accountname``, ``current_major_version`` and
    ``catalog_status``.
    """
    rows = with_cluster(instances_in_window(instances, first, last, partition_days), cluster_membership(clusters))
    rows = with_backup(rows, instance_snapshots, cluster_snapshots, first, last, partition_days)
    rows = with_account_name(rows, organization)
    rows = rows.join(F.broadcast(catalog_entries(engine_versions)), ["engine", "engineversion"], "left")
    return rows.withColumn("collection_day", F.col("cday").try_cast("date"))


BACKUP_VIEW_COLUMNS = [
    "dbinstanceidentifier",
    "dbinstanceclass",
    "engine",
    "endpoint",
    "allocatedstorage",
    "instancecreatetime",
    "preferredbackupwindow",
    "backupretentionperiod",
    "dbparametergroups",
    "preferredmaintenancewindow",
    "multiaz",
    "engineversion",
    "autominorversionupgrade",
    "licensemodel",
    "publiclyaccessible",
    "storageencrypted",
    "dbiresourceid",
    "cacertificateidentifier",
    "dbinstancearn",
    "deletionprotection",
    "certificatedetails",
    "accountid",
    "latestrestorabletime",
    "accountname",
    "region",
]


def backup_view(
    instances: DataFrame,
    clusters: DataFrame,
    instance_snapshots: DataFrame,
    cluster_snapshots: DataFrame,
    organization: DataFrame,
    engine_versions: DataFrame,
) -> DataFrame:
    """Each instance collection with its latest same-day snapshot and the
    version columns of the inventory view."""
    rows = backup_rows(instances, clusters, instance_snapshots, cluster_snapshots, organization, engine_versions)
    majors = F.broadcast(latest_major_versions(engine_versions))
    minors = F.broadcast(
        latest_minor_versions(engine_versions).withColumnRenamed("majorengineversion", "current_major_version")
    )
    rows = rows.join(majors, "engine", "left").join(minors, ["engine", "current_major_version"], "left")
    return backup_view_columns(rows)


def backup_view_columns(rows: DataFrame) -> DataFrame:
    """The backup view's columns from enriched rows that carry the chosen
    snapshot (see :func:`with_backup`)."""
    return rows.select(
        *BACKUP_VIEW_COLUMNS,
        "current_major_version",
        "latest_major_version",
        "latest_major_version_n1",
        "latest_major_version_n2",
        F.col("engineversion").alias("current_minor_version"),
        "latest_minor_version",
        "latest_minor_version_n1",
        "latest_minor_version_n2",
        "dbclusteridentifier",
        F.coalesce(F.col("catalog_status"), F.lit("Unknown")).alias("engine_version_status"),
        F.col("snapshot_id").alias("dbsnapshotidentifier"),
        "snapshotcreatetime",
        "status",
        "vpcid",
        "snapshottype",
        "encrypted",
        F.col("snapshot_arn").alias("dbsnapshotarn"),
        "originalsnapshotcreatetime",
        "snapshottarget",
        "collection_date",
        *PARTITION_COLUMNS,
    )
