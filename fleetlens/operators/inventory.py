"""Inventory rows: instance collections enriched with cluster, account name
and version catalog facts - the row set every inventory report reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import days_between, partition_days_between
from fleetlens.functions.posture import support_status
from fleetlens.operators.catalog import version_lookups
from fleetlens.operators.membership import cluster_membership, with_cluster

#: Instance attributes the inventory view copies from the collected row.
INSTANCE_ATTRIBUTES = [
    "dbinstanceidentifier",
    "dbinstanceclass",
    "engine",
    "dbinstancestatus",
    "endpoint",
    "allocatedstorage",
    "instancecreatetime",
    "preferredbackupwindow",
    "backupretentionperiod",
    "dbsecuritygroups",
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
    "performanceinsightsenabled",
    "databaseinsightsmode",
    "deletionprotection",
    "certificatedetails",
    "accountid",
    "maxallocatedstorage",
    "latestrestorabletime",
    "readreplicasourcedbinstanceidentifier",
    "taglist",
]

PARTITION_COLUMNS = ["payer_id", "year", "month", "day"]


def instances_in_window(
    instances: DataFrame, first: date | None, last: date | None, partition_days: bool = False
) -> DataFrame:
    """Rows whose collection day lies in [first, last]; all rows when no
    window is given.  With ``partition_days`` the same window is also applied
    to the year/month/day partition folders, so unrelated days are never
    listed or opened."""
    if first is None:
        return instances
    rows = instances.filter(days_between("collection_date", first, last or first))
    if partition_days:
        rows = rows.filter(partition_days_between(first, last or first))
    return rows


def with_account_name(df: DataFrame, organization: DataFrame, key: str = "accountid") -> DataFrame:
    """Left join to the organization on id; an id listed twice copies the row."""
    names = organization.select(F.col("id").alias(key), F.col("name").alias("accountname"))
    return df.join(names, key, "left")


def enrich_instances(
    instances: DataFrame,
    clusters: DataFrame,
    organization: DataFrame,
    engine_versions: DataFrame,
    major_versions: DataFrame | None = None,
    as_of: date | None = None,
    same_day_membership: bool = False,
) -> DataFrame:
    """Instance rows x membership x catalog entries x organization rows.

    Adds ``dbclusteridentifier`` (from membership), ``accountname``,
    ``current_major_version``, ``catalog_status`` (NULL without a catalog
    match), the latest N, N-1, N-2 majors and minors, and - when lifecycles
    are given - the four support dates and ``rds_support_status`` at
    ``as_of``.  Repeats and join copies are kept.  Membership ignores dates
    unless ``same_day_membership``.
    """
    lookups = version_lookups(engine_versions, major_versions)
    rows = with_cluster(instances, cluster_membership(clusters, by_day=same_day_membership))
    rows = rows.join(lookups["catalog"], ["engine", "engineversion"], "left")
    rows = with_account_name(rows, organization)
    rows = rows.join(lookups["majors"], "engine", "left")
    rows = rows.join(lookups["minors"], ["engine", "current_major_version"], "left")
    if major_versions is not None:
        rows = rows.join(lookups["lifecycles"], ["engine", "current_major_version"], "left")
        if as_of is not None:
            rows = rows.withColumn(
                "rds_support_status",
                support_status("standard_support_end", "extended_support_end", as_of),
            )
    return rows


def inventory_day_rows(
    instances: DataFrame,
    clusters: DataFrame,
    organization: DataFrame,
    engine_versions: DataFrame,
    first: date,
    last: date | None = None,
) -> DataFrame:
    """The report row set for collection days [first, last] (one day by default)."""
    rows = enrich_instances(
        instances_in_window(instances, first, last), clusters, organization, engine_versions
    )
    return rows.withColumn("engine_version_status", F.coalesce(F.col("catalog_status"), F.lit("Unknown")))


def inventory_view(
    instances: DataFrame,
    clusters: DataFrame,
    organization: DataFrame,
    engine_versions: DataFrame,
    major_versions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Every instance collection with cluster, account name, latest three
    majors and minors, version status and support status and dates."""
    rows = enrich_instances(instances, clusters, organization, engine_versions, major_versions, as_of)
    return inventory_view_columns(rows)


def inventory_view_columns(rows: DataFrame) -> DataFrame:
    """The inventory view's columns from enriched rows (with lifecycles)."""
    return rows.select(
        *INSTANCE_ATTRIBUTES,
        "accountname",
        "collection_date",
        "region",
        "dbclusteridentifier",
        "current_major_version",
        "latest_major_version",
        "latest_major_version_n1",
        "latest_major_version_n2",
        F.col("engineversion").alias("current_minor_version"),
        "latest_minor_version",
        "latest_minor_version_n1",
        "latest_minor_version_n2",
        F.coalesce(F.col("catalog_status"), F.lit("Unknown")).alias("engine_version_status"),
        "rds_support_status",
        "standard_support_start",
        "standard_support_end",
        "extended_support_start",
        "extended_support_end",
        *PARTITION_COLUMNS,
    )


def instance_support_status(
    instances: DataFrame,
    engine_versions: DataFrame,
    major_versions: DataFrame,
    day: date,
    as_of: date,
) -> DataFrame:
    """Support phase of every instance collected on ``day``, judged at ``as_of``."""
    lookups = version_lookups(engine_versions, major_versions)
    catalog = lookups["catalog"].select("engine", "engineversion", "current_major_version").distinct()
    rows = (
        instances_in_window(instances, day, day)
        .select("accountid", "region", "dbinstanceidentifier", "engine", "engineversion")
        .distinct()
        .join(F.broadcast(catalog), ["engine", "engineversion"], "left")
        .join(lookups["lifecycles"], ["engine", "current_major_version"], "left")
    )
    status = support_status("standard_support_end", "extended_support_end", as_of)
    return rows.select(
        "accountid",
        "region",
        "dbinstanceidentifier",
        "engine",
        "engineversion",
        "current_major_version",
        "standard_support_end",
        "extended_support_end",
        status.alias("rds_support_status"),
        F.when(status == "Extended Support", F.lit(1)).otherwise(F.lit(0)).alias("extended_flag"),
    )
