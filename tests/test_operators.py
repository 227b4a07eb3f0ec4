"""Hand-built cases for the view operators: version ranking, cluster
membership, snapshot routing, backup freshness, maintenance matching, tags and
the I/O advice.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.operators import backups as B
from fleetlens.operators import catalog
from fleetlens.operators import costs as O
from fleetlens.operators.maintenance import with_maintenance
from fleetlens.operators.membership import cluster_membership
from fleetlens.operators.tags import tags_view

def _key(row):
    return tuple("" if v is None else v for v in row)


VERSIONS = "engine string, engineversion string, majorengineversion string, status string, supportslimitlessdatabase boolean"


def test_latest_majors_skip_limitless_and_rank_numerically(spark):
    rows = [
        ("postgres", "9.6.1", "9.6", "available", False),
        ("postgres", "10.1", "10", "available", None),
        ("postgres", "15.2", "15", "available", False),
        ("postgres", "16.1", "16", "available", False),
        ("postgres", "17.1-limitless", "17", "available", True),
        ("postgres", "18.0", "18", "deprecated", False),
        ("postgres", "16.1", "16", "available", False),
    ]
    got = catalog.latest_major_versions(spark.createDataFrame(rows, VERSIONS)).collect()
    assert [tuple(r) for r in got] == [("postgres", "16", "15", "10")]


def test_latest_minors_any_status_and_text_tiebreak(spark):
    rows = [
        ("mysql", "8.0.9", "8.0", "available", False),
        ("mysql", "8.0.35", "8.0", "available", False),
        ("mysql", "8.0.36", "8.0", "deprecated", None),
        ("aurora-mysql", "8.0.mysql_aurora.3.10.0", "8.0", "available", False),
        ("aurora-mysql", "8.0.mysql_aurora.3.9.0", "8.0", "available", False),
    ]
    got = {r.engine: tuple(r)[2:] for r in catalog.latest_minor_versions(spark.createDataFrame(rows, VERSIONS)).collect()}
    assert got["mysql"] == ("8.0.36", "8.0.35", "8.0.9")
    assert got["aurora-mysql"] == ("8.0.mysql_aurora.3.9.0", "8.0.mysql_aurora.3.10.0", None)


CLUSTERS = "accountid string, region string, dbclusteridentifier string, dbclustermembers array<struct<dbinstanceidentifier:string>>"


def test_membership_ignores_days_and_drops_empty_lists(spark):
    rows = [
        ("a1", "r1", "c-A", [("i1",)]),
        ("a1", "r1", "c-B", [("i1",), (None,)]),
        ("a1", "r1", "c-A", [("i1",)]),
        ("a1", "r1", "c-C", []),
        ("a1", "r1", "c-D", None),
    ]
    got = sorted((tuple(r) for r in cluster_membership(spark.createDataFrame(rows, CLUSTERS)).collect()), key=_key)
    assert got == [("a1", "r1", "c-A", "i1"), ("a1", "r1", "c-B", None), ("a1", "r1", "c-B", "i1")]


SNAPS = (
    "accountid string, dbinstanceidentifier string, dbsnapshotidentifier string, dbsnapshotarn string, "
    "snapshotcreatetime string, originalsnapshotcreatetime string, snapshottype string, snapshottarget string, "
    "status string, vpcid string, encrypted boolean, collection_date string, region string"
)
CSNAPS = (
    "accountid string, dbclusteridentifier string, dbclustersnapshotidentifier string, dbclustersnapshotarn string, "
    "snapshotcreatetime string, status string, vpcid string, snapshottype string, storageencrypted boolean, "
    "collection_date string, region string"
)
INSTANCES = "accountid string, region string, dbinstanceidentifier string, collection_date string"


def _snap(acct, inst, sid, created, day, region="r1"):
    return (acct, inst, sid, f"arn:{sid}", created, None, "automated", "region", "available", "vpc", True, f"{day} 12:00:00", region)


def test_newest_snapshot_with_mixed_iso_forms_and_null_times(spark):
    rows = [
        _snap("a1", "i1", "s1", "2024-02-13T10:00:00Z", "2024-02-14"),
        _snap("a1", "i1", "s2", "2024-02-13T11:00:00.5+00:00", "2024-02-14"),
        _snap("a1", "i1", "s3", None, "2024-02-14"),
        _snap("a1", "i1", "s4", "not a time", "2024-02-14"),
    ]
    got = B.latest_instance_snapshot(spark.createDataFrame(rows, SNAPS)).collect()
    assert [(r.dbsnapshotidentifier, r.collection_day) for r in got] == [("s2", date(2024, 2, 14))]


def test_freshness_boundaries_and_cluster_routing(spark):
    instances = spark.createDataFrame(
        [
            ("a1", "r1", "solo", "2024-02-14 23:00:00"),  # snapshot 02-13 00:01 -> fresh
            ("a1", "r1", "stale", "2024-02-14 23:00:00"),  # snapshot 02-12 23:59 -> not fresh
            ("a1", "r1", "none", "2024-02-14 23:00:00"),  # no snapshot
            ("a1", "r1", "member", "2024-02-14 23:00:00"),  # only an instance snapshot -> nothing
            ("a1", "r2", "solo", "2024-02-14 23:00:00"),  # same name in another region shares it
        ],
        INSTANCES,
    )
    clusters = spark.createDataFrame([("a1", "r1", "c1", [("member",)])], CLUSTERS)
    snaps = spark.createDataFrame(
        [
            _snap("a1", "solo", "s-solo", "2024-02-13T00:01:00Z", "2024-02-14"),
            _snap("a1", "stale", "s-stale", "2024-02-12T23:59:00Z", "2024-02-14"),
            _snap("a1", "member", "s-member", "2024-02-14T01:00:00Z", "2024-02-14"),
        ],
        SNAPS,
    )
    csnaps = spark.createDataFrame([], CSNAPS)
    rows = B.instance_backup_freshness(instances, clusters, snaps, csnaps).collect()
    got = sorted(((r.region, r.dbinstanceidentifier, r.snapshot_id, r.fresh) for r in rows), key=_key)
    assert got == [
        ("r1", "member", None, 0),
        ("r1", "none", None, 0),
        ("r1", "solo", "s-solo", 1),
        ("r1", "stale", "s-stale", 0),
        ("r2", "solo", "s-solo", 1),
    ]


def test_cluster_members_take_the_cluster_snapshot(spark):
    instances = spark.createDataFrame([("a1", "r1", "m1", "2024-02-14 05:00:00")], INSTANCES)
    clusters = spark.createDataFrame([("a1", "r1", "c1", [("m1",)])], CLUSTERS)
    snaps = spark.createDataFrame([], SNAPS)
    csnaps = spark.createDataFrame(
        [("a1", "c1", "cs1", "arn:cs1", "2024-02-15T01:00:00Z", "available", "vpc", "manual", True, "2024-02-14 04:00:00", "r1")],
        CSNAPS,
    )
    (row,) = B.instance_backup_freshness(instances, clusters, snaps, csnaps).collect()
    assert (row.dbclusteridentifier, row.snapshot_id, row.fresh) == ("c1", "cs1", 1)


ACTIONS = (
    "resourceidentifier string, action string, accountid string, region string, payer_id string, collection_date string, "
    "description string, currentapplydate string, autoappliedafterdate string, forcedapplydate string, optinstatus string"
)


def test_maintenance_matches_arn_and_same_day_only(spark):
    rows = spark.createDataFrame(
        [("arn:db:i1", "a1", "r1", "p1", "2024-02-14 23:50:00")],
        "dbinstancearn string, accountid string, region string, payer_id string, collection_date string",
    )
    actions = spark.createDataFrame(
        [
            ("arn:db:i1", "os-upgrade", "a1", "r1", "p1", "2024-02-14 01:00:00", "d", "2024-03-01", None, None, None),
            ("arn:db:i1", "undated", "a1", "r1", "p1", "2024-02-14 01:00:00", "d", None, None, None, None),
            ("arn:db:i1", "next-day", "a1", "r1", "p1", "2024-02-15 00:10:00", "d", None, None, None, None),
            ("arn:cluster:c1", "cluster-level", "a1", "r1", "p1", "2024-02-14 01:00:00", "d", None, None, None, None),
        ],
        ACTIONS,
    )
    got = sorted(r.action for r in with_maintenance(rows, actions).collect())
    assert got == ["os-upgrade", "undated"]


def test_tags_keep_case_and_drop_empty_keys(spark):
    df = spark.createDataFrame(
        [
            ("i1", "arn1", [("env", "prod"), ("Env", "prod "), ("", "x"), (None, "y"), ("owner", None)]),
            ("i1", "arn1", [("env", "prod")]),
            ("i2", "arn2", []),
            ("i3", "arn3", None),
        ],
        "dbinstanceidentifier string, dbinstancearn string, taglist array<struct<key:string,value:string>>",
    )
    got = sorted(((r.dbinstanceidentifier, r.tag_info) for r in tags_view(df).collect()), key=_key)
    assert got == [("i1", None), ("i1", "Env:prod "), ("i1", "env:prod")]


def test_io_recommendation_thresholds(spark):
    """(compute, io, storage) = (50, 40, 10), (65, 25, 10), (75, 15, 10)."""
    billing_schema = (
        "bill_payer_account_id string, line_item_usage_account_id string, line_item_usage_account_name string, "
        "product_region_code string, product map<string,string>, line_item_usage_start_date timestamp, "
        "line_item_usage_type string, line_item_resource_id string, line_item_unblended_cost decimal(24,10), "
        "line_item_product_code string, line_item_line_item_type string"
    )
    lines = []
    for name, (compute, io, storage) in {"c1": (50, 40, 10), "c2": (65, 25, 10), "c3": (75, 15, 10)}.items():
        arn = f"arn:aws:rds:us-east-1:111122223333:cluster:cluster-{name.upper()}"
        for usage, cost in (("InstanceUsage:db.r6g.large", compute), ("Aurora:StorageIOUsage", io), ("Aurora:StorageUsage", storage)):
            lines.append(("p", "111122223333", "acct", "us-east-1", {"database_engine": "Aurora MySQL"},
                          None, usage, arn, Decimal(cost), "AmazonRDS", "Usage"))
    billing = spark.createDataFrame(lines, billing_schema).withColumn(
        "line_item_usage_start_date", F.lit("2024-01-10 00:00:00").cast("timestamp")
    )
    clusters = spark.createDataFrame(
        [("111122223333", "us-east-1", n, f"cluster-{n.upper()}", "aurora-mysql") for n in ("c1", "c2", "c3")],
        "accountid string, region string, dbclusteridentifier string, dbclusterresourceid string, engine string",
    )
    instances = spark.createDataFrame(
        [("111122223333", "us-east-1", n, f"{n}-i1") for n in ("c1", "c2", "c3")],
        "accountid string, region string, dbclusteridentifier string, dbinstanceidentifier string",
    )
    rows = O.io_optimization(billing, clusters, instances, date(2024, 2, 14)).collect()
    got = sorted((r.dbclusteridentifier, r.io_pct, r.estimated_savings, r.recommendation, r.dbinstanceidentifiers) for r in rows)
    assert got == [
        ("c1", 40.0, 12.5, "Aurora IO Optimized - Recommended", ""),
        ("c2", 25.0, -7.0, "Aurora IO Optimized - Review", ""),
        ("c3", 15.0, -20.0, "Aurora IO Optimized - Not Recommended", ""),
    ]


def test_adaptive_grain(spark):
    df = spark.createDataFrame([("2023-11-15 10:00:00",), ("2023-10-15 10:00:00",)], "t string").select(
        F.col("t").cast("timestamp").alias("line_item_usage_start_date")
    )
    got = [r[0] for r in df.select(F.to_date(O.adaptive_usage_date(date(2024, 2, 14)))).collect()]
    assert got == [date(2023, 11, 15), date(2023, 10, 1)]


CLUSTER_RUNS = CLUSTERS + ", collection_date string"


def test_membership_over_history_or_same_day(spark):
    """Instance in cluster A one day and B the next: two rows on both days,
    or one per day with same-day membership."""
    from fleetlens.operators.membership import with_cluster

    clusters = spark.createDataFrame(
        [("a1", "r1", "A", [("i1",)], "2024-02-13 10:00:00"), ("a1", "r1", "B", [("i1",)], "2024-02-14 10:00:00")],
        CLUSTER_RUNS,
    )
    instances = spark.createDataFrame(
        [("a1", "r1", "i1", "2024-02-13 11:00:00"), ("a1", "r1", "i1", "2024-02-14 11:00:00")], INSTANCES
    )
    history = sorted((r.collection_date[:10], r.dbclusteridentifier) for r in with_cluster(instances, cluster_membership(clusters)).collect())
    assert history == [("2024-02-13", "A"), ("2024-02-13", "B"), ("2024-02-14", "A"), ("2024-02-14", "B")]
    same_day = with_cluster(instances, cluster_membership(clusters, by_day=True)).collect()
    assert sorted((r.collection_date[:10], r.dbclusteridentifier) for r in same_day) == [("2024-02-13", "A"), ("2024-02-14", "B")]
    assert "cday" not in with_cluster(instances, cluster_membership(clusters, by_day=True)).columns


def test_snapshots_shared_across_regions_unless_matched(spark):
    instances = spark.createDataFrame(
        [("a1", "r1", "db", "2024-02-14 10:00:00"), ("a1", "r2", "db", "2024-02-14 10:00:00")], INSTANCES
    ).withColumn("dbclusteridentifier", F.lit(None).cast("string"))
    snaps = spark.createDataFrame(
        [
            _snap("a1", "db", "old-r1", "2024-02-13T01:00:00Z", "2024-02-14", region="r1"),
            _snap("a1", "db", "new-r2", "2024-02-14T01:00:00Z", "2024-02-14", region="r2"),
        ],
        SNAPS,
    )
    csnaps = spark.createDataFrame([], CSNAPS)
    shared = sorted((r.region, r.snapshot_id) for r in B.with_backup(instances, snaps, csnaps).collect())
    assert shared == [("r1", "new-r2"), ("r2", "new-r2")]
    matched = sorted((r.region, r.snapshot_id) for r in B.with_backup(instances, snaps, csnaps, match_region=True).collect())
    assert matched == [("r1", "old-r1"), ("r2", "new-r2")]


def test_two_part_minor_versions_rank_by_number(spark):
    rows = [("aurora-postgresql", v, "13", "available", None) for v in ("13.9", "13.12", "13.15", "13.4")]
    got = catalog.latest_minor_versions(spark.createDataFrame(rows, VERSIONS)).collect()
    assert [tuple(r)[2:] for r in got] == [("13.15", "13.12", "13.9")]
