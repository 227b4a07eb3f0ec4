"""Cluster membership of instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSTANCE_KEY = ["accountid", "region", "dbinstanceidentifier"]


def cluster_membership(clusters: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct (accountid, region, dbclusteridentifier, dbinstanceidentifier)
    over all collected history.

    Collection dates are ignored on purpose: an instance that moved between
    clusters belongs to both on every day.  NULL or empty member lists give no
    row.  The table grows with the number of clusters, not with days.

    ``clusters`` may also be a membership table published earlier (it has no
    member list column); it is then used as it is.  With ``by_day`` the
    membership keeps the collection day (``cday``) so that an instance is
    attached only to the clusters that listed it on the same day.
    """
    if "dbclustermembers" not in clusters.columns:
        return clusters.select("accountid", "region", "dbclusteridentifier", "dbinstanceidentifier")
    day = [F.substring("collection_date", 1, 10).alias("cday")] if by_day else []
    return (
        clusters.select(
            "accountid", "region", "dbclusteridentifier", *day, F.explode("dbclustermembers").alias("member")
        )
        .select(
            "accountid",
            "region",
            "dbclusteridentifier",
            F.col("member.dbinstanceidentifier").alias("dbinstanceidentifier"),
            *(["cday"] if by_day else []),
        )
        .distinct()
    )


def with_cluster(instances: DataFrame, membership: DataFrame) -> DataFrame:
    """Attach the cluster from membership, one row per match (NULL if none).

    The instance row's own ``dbclusteridentifier`` is replaced.  Spark picks
    the join strategy at run time: membership is broadcast while it is small
    and shuffled on the instance key otherwise.  A day-keyed membership (see
    ``cluster_membership(by_day=True)``) is matched on the collection day too.
    """
    base = instances.drop("dbclusteridentifier") if "dbclusteridentifier" in instances.columns else instances
    if "cday" in membership.columns:
        keyed = base.withColumn("cday", F.substring("collection_date", 1, 10))
        return keyed.join(membership, INSTANCE_KEY + ["cday"], "left").drop("cday")
    return base.join(membership, INSTANCE_KEY, "left")


def cluster_instance_map(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Clusters with the instances that name them, keyed for billing lines.

    Both sides are reduced to their distinct keys before the join, so the join
    grows with clusters and instances, not with collection days squared.
    """
    cluster_side = (
        clusters.filter(F.col("dbclusterresourceid").isNotNull())
        .select(
            "accountid",
            "dbclusteridentifier",
            F.lower("dbclusterresourceid").alias("dbclusterresourceid"),
            "region",
            "engine",
        )
        .distinct()
    )
    instance_side = (
        instances.filter(F.col("dbclusteridentifier").isNotNull())
        .select("accountid", "dbclusteridentifier", "region", "dbinstanceidentifier")
        .distinct()
    )
    return (
        cluster_side.join(instance_side, ["accountid", "dbclusteridentifier", "region"], "inner")
        .select("accountid", "dbclusteridentifier", "dbclusterresourceid", "dbinstanceidentifier", "region", "engine")
        .distinct()
    )
