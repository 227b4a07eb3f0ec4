"""Inventory, version, support, security and auto-backup reports.

Every job reads the tables under ``root`` and returns a DataFrame.  Day
reports read the instance rows of one collection day (default: two days before
``as_of``); the day filter is applied to the scan, before any join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import posture as P
from fleetlens.functions import versions as V
from fleetlens.functions.dates import day_date, shift_days
from fleetlens.operators import catalog as catalog_ops
from fleetlens.operators.inventory import (
    enrich_instances,
    instance_support_status as support_status_rows,
    instances_in_window,
    inventory_day_rows as day_rows,
    inventory_view as build_inventory_view,
)
from fleetlens.operators.maintenance import maintenance_view_columns, pending_flag, with_maintenance
from fleetlens.operators.membership import cluster_instance_map as build_cluster_instance_map
from fleetlens.operators.membership import cluster_membership as build_cluster_membership
from fleetlens.operators.numbering import page_of
from fleetlens.operators.tags import tags_view as build_tags_view
from fleetlens.operators.filters import INVENTORY_COLUMNS, filter_list, filter_scope
from fleetlens.operators.tags import with_tag
from fleetlens.plans.common import instance_count, pct, resolve, top_k, with_total
from fleetlens.sources.tables import FleetTables

DAY_ROW_COLUMNS = [
    "accountid",
    "accountname",
    "region",
    "dbinstanceidentifier",
    "dbinstanceclass",
    "engine",
    "engineversion",
    "dbclusteridentifier",
    "current_major_version",
    "engine_version_status",
    "latest_major_version",
    "latest_minor_version",
    "collection_date",
]


def inventory_rows(t: FleetTables, first: date, last: date | None = None, lifecycles: bool = False, as_of: date | None = None) -> DataFrame:
    """Instance rows of the days from ``first`` to ``last`` with account names
    and catalog facts, within the tables' scope."""
    rows = enrich_instances(
        instances_in_window(t.instances, first, last or first, t.day_partitions),
        t.membership_source,
        t.organization,
        t.engine_versions,
        t.major_versions if lifecycles else None,
        as_of,
    )
    rows = rows.withColumn("engine_version_status", F.coalesce(F.col("catalog_status"), F.lit("Unknown")))
    return scoped(t, rows)


def scoped(t: FleetTables, rows: DataFrame) -> DataFrame:
    """Apply the tables' report scope to inventory rows (with account names)."""
    rows = filter_scope(rows, t.scope, INVENTORY_COLUMNS)
    if t.scope is not None and t.scope.carried_tags():
        rows = with_tag(rows, build_tags_view(t.instances), *t.scope.carried_tags())
    return rows


def scoped_instances(t: FleetTables) -> DataFrame:
    """Instance rows within the report scope, for jobs that add no account
    names; names are looked up in the organization table."""
    rows = t.instances
    if t.scope is None:
        return rows
    rows = filter_scope(rows, t.scope.without_names(), INVENTORY_COLUMNS)
    if t.scope.account_names:
        named = filter_list(t.organization, "name", t.scope.account_names).select(F.col("id").alias("accountid"))
        rows = rows.join(named, "accountid", "left_semi")
    if t.scope.carried_tags():
        rows = with_tag(rows, build_tags_view(t.instances), *t.scope.carried_tags())
    return rows


# ------------------------------------------------------------------ catalogs


def latest_major_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest, second and third newest available major version per engine."""
    return catalog_ops.latest_major_versions(FleetTables.of(spark, root).engine_versions)


def latest_minor_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest, second and third newest version per engine and major version."""
    return catalog_ops.latest_minor_versions(FleetTables.of(spark, root).engine_versions)


def support_lifecycle_dates(spark: SparkSession, root: str) -> DataFrame:
    """Standard and extended support start and end dates per engine and major version."""
    return catalog_ops.support_lifecycle_dates(FleetTables.of(spark, root).major_versions)


def engine_version_keys(spark: SparkSession, root: str) -> DataFrame:
    """Text sort key and numeric version number of every catalog version."""
    return catalog_ops.engine_version_keys(FleetTables.of(spark, root).engine_versions)


def cluster_membership(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cluster membership of instances over all collected history."""
    return build_cluster_membership(FleetTables.of(spark, root).membership_source)


def cluster_instance_map(spark: SparkSession, root: str) -> DataFrame:
    """Clusters with the instances that name them, with lower-cased resource ids for matching billing lines."""
    t = FleetTables.of(spark, root)
    return build_cluster_instance_map(t.clusters, t.instances)


# ------------------------------------------------------------------ views


def inventory_day_rows(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """One day's instance rows with cluster, account name, resolved major,
    catalog status and latest versions."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    rows = day_rows(t.instances, t.membership_source, t.organization, t.engine_versions, d)
    return scoped(t, rows).select(*DAY_ROW_COLUMNS)


def inventory_view(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Every instance collection with cluster, account name, latest versions, version status and support phase."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return scoped(
        t, build_inventory_view(t.instances, t.membership_source, t.organization, t.engine_versions, t.major_versions, a)
    )


def maintenance_view(spark: SparkSession, root: str) -> DataFrame:
    """Each instance collection with its same-day pending actions."""
    t = FleetTables.of(spark, root)
    rows = scoped(t, enrich_instances(t.instances, t.membership_source, t.organization, t.engine_versions))
    return with_maintenance(rows, t.maintenance_actions).select(*maintenance_view_columns())


def tags_view(spark: SparkSession, root: str) -> DataFrame:
    """Distinct instance, ARN and 'key:value' tag over all collected history."""
    return build_tags_view(scoped_instances(FleetTables.of(spark, root)))


def instance_support_status(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Support phase and end dates of every instance collected on one day, judged at as_of."""
    t = FleetTables.of(spark, root)
    a, d = resolve(as_of, day)
    return support_status_rows(scoped_instances(t), t.engine_versions, t.major_versions, d, a)


# ------------------------------------------------------------------ fleet sheet


def fleet_kpis(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Distinct instances, accounts, regions, engines and classes on one day."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return inventory_rows(t, d).agg(
        instance_count().alias("total_instances"),
        F.count_distinct("accountid").alias("total_accounts"),
        F.count_distinct("region").alias("total_regions"),
        F.count_distinct("engine").alias("total_engines"),
        F.count_distinct("dbinstanceclass").alias("total_classes"),
    )


def instances_by_account_region(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Distinct instances per account name and region on one day, largest first."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        inventory_rows(t, d)
        .groupBy("accountname", "region")
        .agg(instance_count().alias("instances"))
        .orderBy(F.col("instances").desc(), "accountname", "region")
    )


def instances_by_account_engine(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Distinct instances per account name and engine on one day."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return inventory_rows(t, d).groupBy("accountname", "engine").agg(instance_count().alias("instances"))


def fleet_distribution(
    spark: SparkSession, root: str, by: str = "account", day: date | str | None = None, as_of: date | str | None = None
) -> DataFrame:
    """Top five account names or regions by row count, with their distinct
    instances and share of all distinct instances of the day."""
    column = {"account": "accountname", "region": "region"}[by]
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    rows = inventory_rows(t, d)
    groups = rows.groupBy(F.col(column).alias("group_value")).agg(
        F.count(F.lit(1)).alias("row_count"), instance_count().alias("instances")
    )
    total = rows.agg(instance_count().alias("all_instances"))
    ranked = with_total(top_k(groups, [F.col("row_count").desc(), F.col("group_value").asc_nulls_last()], 5), total, "all_instances")
    return ranked.select(
        "rank", "group_value", "row_count", "instances", pct(F.col("instances"), F.col("all_instances")).alias("share_pct")
    )


def engine_mix(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Inventory rows per engine on one day, engines in descending order."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return inventory_rows(t, d).groupBy("engine").agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.col("engine").desc())


def dimension_column(dimension: str) -> F.Column:
    """The grouping column a dimension switch picks; unknown names give NULL."""
    columns = {
        "account": F.col("accountname"),
        "region": F.col("region"),
        "engine": F.col("engine"),
        "class": F.col("dbinstanceclass"),
        "processor": P.processor_type("dbinstanceclass"),
    }
    return columns.get(dimension, F.lit(None).cast("string"))


def daily_instance_counts(spark: SparkSession, root: str, dimension: str = "engine", as_of: date | str | None = None) -> DataFrame:
    """Rows per collection day and chosen dimension over the last 30 days."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    rows = inventory_rows(t, shift_days(a, -29), a)
    return (
        rows.groupBy(day_date("collection_date").alias("collection_day"), dimension_column(dimension).alias("dimension_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("collection_day")
    )


def inventory_history(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Sixty days of instance collections with latest-version and backup status."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    rows = inventory_rows(t, shift_days(a, -59), a)
    return rows.select(
        "accountid",
        "accountname",
        "dbinstanceidentifier",
        "dbclusteridentifier",
        "engine",
        "engineversion",
        "region",
        "current_major_version",
        "latest_major_version",
        V.latest_flag("current_major_version", "latest_major_version").alias("major_status"),
        "latest_minor_version",
        V.latest_flag("engineversion", "latest_minor_version").alias("minor_status"),
        P.backup_status().alias("backup_status"),
        "collection_date",
        "engine_version_status",
    ).distinct()


# ------------------------------------------------------------------ versions sheet


def _compliance(rows: DataFrame, major_lag: int, minor_lag: int, minor_rule: str = "text") -> DataFrame:
    target_major = V.pick_target("major", major_lag)
    target_minor = V.pick_target("minor", minor_lag)
    return rows.withColumns(
        {
            "target_major_version": target_major,
            "target_minor_version": target_minor,
            "major_status": V.major_status("current_major_version", target_major),
            "minor_status": V.minor_status("engineversion", target_minor, minor_rule),
            "auto_minor_status": P.auto_minor_status(),
        }
    )


COMPLIANCE_COLUMNS = [
    "collection_day",
    "accountid",
    "accountname",
    "dbinstanceidentifier",
    "engine",
    "region",
    "current_major_version",
    "target_major_version",
    "major_status",
    "current_minor_version",
    "target_minor_version",
    "minor_status",
    "auto_minor_status",
]


def version_compliance_detail(
    spark: SparkSession,
    root: str,
    major_lag: int = 0,
    minor_lag: int = 0,
    day: date | str | None = None,
    as_of: date | str | None = None,
    minor_rule: str = "text",
) -> DataFrame:
    """Per instance on one day: current and target versions and verdicts."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    rows = _compliance(inventory_rows(t, d), major_lag, minor_lag, minor_rule).withColumns(
        {"collection_day": day_date("collection_date"), "current_minor_version": F.col("engineversion")}
    )
    return rows.select(*COMPLIANCE_COLUMNS).distinct()


def version_compliance_numeric(
    spark: SparkSession,
    root: str,
    minor_lag: int = 0,
    day: date | str | None = None,
    as_of: date | str | None = None,
) -> DataFrame:
    """Per instance on one day: whether its minor version meets the target as a
    number, next to the verdict that compares texts.

    Builds of one version that differ by their suffix only are equal.
    """
    detail = version_compliance_detail(spark, root, 0, minor_lag, day, as_of)

    def number(version: str) -> F.Column:
        plain = F.regexp_replace(version, "(?s)[-_].*", "")
        named = F.col(version).contains("aurora") | F.col(version).contains("ru-")
        return F.coalesce(V.version_number(F.when(named, F.col(version)).otherwise(plain)), F.lit(0).cast("long"))

    meets = F.col("target_minor_version").isNull() | (F.col("current_number") >= F.col("target_number"))
    return (
        detail.withColumns({"current_number": number("current_minor_version"), "target_number": number("target_minor_version")})
        .select(
            "collection_day",
            "accountid",
            "accountname",
            "dbinstanceidentifier",
            "engine",
            "region",
            "current_minor_version",
            "target_minor_version",
            "current_number",
            "target_number",
            F.when(meets, "True").otherwise("False").alias("minor_status"),
            F.col("minor_status").alias("text_minor_status"),
        )
        .distinct()
    )


def version_compliance_page(
    spark: SparkSession,
    root: str,
    page: int = 1,
    major_lag: int = 0,
    minor_lag: int = 0,
    day: date | str | None = None,
    as_of: date | str | None = None,
    page_size: int = 100,
    minor_rule: str = "text",
) -> DataFrame:
    """One page of the compliance table in a fixed total order; every page
    costs the same, however deep it lies."""
    detail = version_compliance_detail(spark, root, major_lag, minor_lag, day, as_of, minor_rule)
    lead = ["accountid", "region", "dbinstanceidentifier"]
    order = [F.col(c).asc_nulls_last() for c in lead + [c for c in COMPLIANCE_COLUMNS if c not in lead]]
    return page_of(detail, order, page, page_size).select(
        "row_number", "accountid", "region", "dbinstanceidentifier", "major_status", "minor_status"
    )


def version_kpis(
    spark: SparkSession,
    root: str,
    major_lag: int = 0,
    minor_lag: int = 0,
    day: date | str | None = None,
    as_of: date | str | None = None,
    minor_rule: str = "text",
) -> DataFrame:
    """Auto-upgrade, major and minor compliance and extended-support gauges."""
    t = FleetTables.of(spark, root)
    a, d = resolve(as_of, day)
    rows = _compliance(inventory_rows(t, d, lifecycles=True, as_of=a), major_lag, minor_lag, minor_rule)
    counts = rows.agg(
        instance_count().alias("instances"),
        F.count_if(F.coalesce(F.col("autominorversionupgrade"), F.lit(False))).alias("auto_minor_count"),
        F.count_if(F.col("major_status") == "True").alias("major_ok_count"),
        F.count_if(F.col("minor_status") == "True").alias("minor_ok_count"),
        F.count_if(F.col("rds_support_status") == "Extended Support").alias("extended_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return counts.select(
        "instances",
        "auto_minor_count",
        "major_ok_count",
        "minor_ok_count",
        "extended_count",
        pct(F.col("auto_minor_count"), F.col("instances")).alias("auto_minor_pct"),
        pct(F.col("major_ok_count"), F.col("instances")).alias("major_ok_pct"),
        pct(F.col("minor_ok_count"), F.col("instances")).alias("minor_ok_pct"),
        pct(F.col("extended_count"), F.col("row_count")).alias("extended_pct"),
    )


def support_summary(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per instance on one day: support status and support dates."""
    t = FleetTables.of(spark, root)
    a, d = resolve(as_of, day)
    return (
        inventory_rows(t, d, lifecycles=True, as_of=a)
        .select(
            "accountid",
            "accountname",
            "dbinstanceidentifier",
            "dbclusteridentifier",
            "engine",
            "engineversion",
            "region",
            "standard_support_start",
            "standard_support_end",
            "extended_support_start",
            "extended_support_end",
            "rds_support_status",
            "collection_date",
        )
        .distinct()
    )


def pending_maintenance(spark: SparkSession, root: str, day: date | str = "2024-11-20") -> DataFrame:
    """Pending actions per instance on one day and how many carry a date."""
    t = FleetTables.of(spark, root)
    _, d = resolve(None, day)
    actions = instances_in_window(t.maintenance_actions, d, d, t.day_partitions)
    rows = with_maintenance(inventory_rows(t, d), actions)
    keys = [
        "accountid",
        "accountname",
        "region",
        "dbinstanceidentifier",
        "action",
        "description",
        "currentapplydate",
        "forcedapplydate",
        "autoappliedafterdate",
    ]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(pending_flag()).cast("long").alias("dated_count")
    )


# ------------------------------------------------------------------ security sheet


def security_kpis(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Public, unencrypted, multi-AZ, advanced-insights and certificate gauges."""
    t = FleetTables.of(spark, root)
    a, d = resolve(as_of, day)
    rows = inventory_rows(t, d)
    counts = rows.agg(
        instance_count().alias("instances"),
        F.sum(P.public_flag()).cast("long").alias("public_count"),
        F.count_if(F.coalesce(~F.col("storageencrypted"), F.lit(False))).alias("unencrypted_count"),
        F.count_if(F.coalesce(F.col("storageencrypted"), F.lit(False))).alias("encrypted_count"),
        F.count_if(F.coalesce(F.col("multiaz"), F.lit(False))).alias("multiaz_count"),
        F.count_if(F.coalesce(F.col("databaseinsightsmode") == "advanced", F.lit(False))).alias("advanced_count"),
        F.count_if(P.certificate_active(F.col("certificatedetails.validtill"), a)).alias("active_cert_count"),
    )
    return counts.select(
        "instances",
        F.coalesce(F.col("public_count"), F.lit(0).cast("long")).alias("public_count"),
        "unencrypted_count",
        "encrypted_count",
        "multiaz_count",
        "advanced_count",
        "active_cert_count",
        pct(F.col("encrypted_count"), F.col("instances")).alias("encrypted_pct"),
        pct(F.col("active_cert_count"), F.col("instances")).alias("active_cert_pct"),
    )


def certificate_status_detail(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per instance on one day: certificate expiry text and whether it is still active at as_of."""
    t = FleetTables.of(spark, root)
    a, d = resolve(as_of, day)
    validtill = F.col("certificatedetails.validtill")
    return (
        inventory_rows(t, d)
        .select(
            "accountid",
            "dbinstanceidentifier",
            "dbclusteridentifier",
            "engine",
            "engineversion",
            "region",
            "cacertificateidentifier",
            validtill.alias("validtill"),
            P.certificate_status(validtill, a).alias("cert_status"),
            "collection_date",
        )
        .distinct()
        .orderBy("dbinstanceidentifier")
    )


def resilience_config_detail(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per instance on one day: multi-AZ, storage autoscaling, maintenance window, insights mode
    and public access labels."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        inventory_rows(t, d)
        .select(
            "accountid",
            "accountname",
            "dbinstanceidentifier",
            "engine",
            "region",
            P.multiaz_status().alias("multiaz_status"),
            P.autoscaling_status().alias("autoscaling_status"),
            P.maintenance_window_status().alias("maintenance_window"),
            P.insights_mode().alias("insights_mode"),
            P.public_status().alias("public_status"),
            "collection_date",
        )
        .distinct()
        .orderBy("accountid", "dbinstanceidentifier")
    )


def encryption_by_engine(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Rows with a known storage-encryption flag per engine and encryption label on one day."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        inventory_rows(t, d)
        .groupBy("engine", P.encryption_status().alias("encryption_status"))
        .agg(F.count("storageencrypted").alias("encrypted_rows"))
    )


def auto_backup_by_engine(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per engine on one day: rows with automated backups enabled and disabled, distinct instances
    and the enabled share."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    retention = F.col("backupretentionperiod")
    counts = inventory_rows(t, d).groupBy("engine").agg(
        F.count_if(F.coalesce(retention >= 1, F.lit(False))).alias("enabled_rows"),
        F.count_if(F.coalesce(retention == 0, F.lit(False))).alias("disabled_rows"),
        instance_count().alias("instances"),
    )
    return counts.withColumn("enabled_pct", pct(F.col("enabled_rows"), F.col("instances")))


def auto_backup_status_14d(spark: SparkSession, root: str, as_of: date | str | None = None) -> DataFrame:
    """Distinct instances per engine and automated-backup status over the last 14 days."""
    t = FleetTables.of(spark, root)
    a, _ = resolve(as_of)
    return (
        inventory_rows(t, shift_days(a, -13), a)
        .groupBy("engine", P.backup_status().alias("backup_status"))
        .agg(instance_count().alias("instances"))
    )


# ------------------------------------------------------------------ filters


def tag_filtered_instances(
    spark: SparkSession, root: str, tag: str = "env:prod", day: date | str | None = None, as_of: date | str | None = None
) -> DataFrame:
    """Instances collected on one day that carried ``tag`` at any time."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    rows = instances_in_window(scoped_instances(t), d, d, t.day_partitions).select(
        "accountid", "region", "dbinstanceidentifier", "dbinstancearn"
    )
    carriers = with_tag(rows, build_tags_view(t.instances), tag)
    return carriers.select("accountid", "region", "dbinstanceidentifier", "dbinstancearn").distinct()


def filter_values(spark: SparkSession, root: str) -> DataFrame:
    """Values the report filters offer, as (field, value) rows."""
    t = FleetTables.of(spark, root)
    inst = scoped_instances(t)
    stacked = inst.select(
        F.explode(
            F.array(
                F.struct(F.lit("accountid").alias("field"), F.col("accountid").alias("value")),
                F.struct(F.lit("region").alias("field"), F.col("region").alias("value")),
                F.struct(F.lit("engine").alias("field"), F.col("engine").alias("value")),
            )
        ).alias("fv")
    ).select("fv.field", "fv.value")
    accounts = inst.select(F.col("accountid").alias("id")).distinct()
    names = t.organization.join(accounts, "id", "left_semi").select(F.lit("accountname").alias("field"), F.col("name").alias("value"))
    tags = build_tags_view(inst).select(F.lit("tag").alias("field"), F.col("tag_info").alias("value"))
    return stacked.unionByName(names).unionByName(tags).filter(F.col("value").isNotNull()).distinct()


# ------------------------------------------------------------------ per-instance tables


def instance_details(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """One day's instance list with cluster and account name, by instance class."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        inventory_rows(t, d)
        .select(
            "accountid",
            "accountname",
            "dbclusteridentifier",
            "dbinstanceidentifier",
            "engine",
            "engineversion",
            "dbinstanceclass",
            "region",
            "collection_date",
        )
        .distinct()
        .orderBy("dbinstanceclass")
    )


def encryption_status_detail(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per instance on one day: storage encryption label and console link."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        inventory_rows(t, d)
        .select(
            "accountid",
            "dbinstanceidentifier",
            "dbclusteridentifier",
            "engine",
            "dbinstanceclass",
            "region",
            P.encryption_status().alias("encryption_status"),
            P.console_link().alias("console_link"),
            "collection_date",
        )
        .distinct()
        .orderBy("accountid", "dbinstanceidentifier")
    )


def auto_backup_detail(spark: SparkSession, root: str, day: date | str | None = None, as_of: date | str | None = None) -> DataFrame:
    """Per instance on one day: automated-backup status, retention days and
    console link (backup tab)."""
    t = FleetTables.of(spark, root)
    _, d = resolve(as_of, day)
    return (
        inventory_rows(t, d)
        .select(
            "accountid",
            "accountname",
            "dbinstanceidentifier",
            "dbclusteridentifier",
            "engine",
            "dbinstanceclass",
            "region",
            P.backup_status().alias("backup_status"),
            "backupretentionperiod",
            P.console_link("maintenance-and-backups").alias("console_link"),
        )
        .distinct()
        .orderBy("accountid", "dbinstanceidentifier")
    )
