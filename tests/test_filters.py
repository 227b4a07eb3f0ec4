"""Scope filters, drill-down, identity and label expressions, and the
snapshot JSON writer.  Small rows are made up for the tests."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import functions as F

from compare import data_root
from fleetlens.functions.keys import engine_in_region, instance_key, is_cluster, window_label
from fleetlens.operators.filters import INVENTORY_COLUMNS, Scope, drill, filter_list, filter_scope
from fleetlens.plans import cost_reports, inventory_reports
from fleetlens.sources.snapshot_files import read_snapshots, write_snapshots
from fleetlens.sources.tables import FleetTables

ROWS = "accountid string, accountname string, region string, engine string, payer_id string, dbinstanceidentifier string, dbclusteridentifier string"


def _rows(spark):
    return spark.createDataFrame(
        [
            ("a1", "alpha", "us-east-1", "mysql", "p1", "db1", "c1"),
            ("a1", "alpha", "eu-west-1", "postgres", "p1", "db2", ""),
            ("a2", None, "us-east-1", "mysql", "p2", "db3", None),
            ("a3", "gamma", None, None, "p2", None, None),
        ],
        ROWS,
    )


def test_scope_filters_drop_nulls_and_ignore_empty_lists(spark):
    df = _rows(spark)
    got = filter_scope(df, Scope(regions=["us-east-1"], engines=[]), INVENTORY_COLUMNS)
    assert sorted(r.dbinstanceidentifier for r in got.collect()) == ["db1", "db3"]
    got = filter_scope(df, Scope(account_names=["alpha"], payers=["p1"]), INVENTORY_COLUMNS)
    assert sorted(r.dbinstanceidentifier for r in got.collect()) == ["db1", "db2"]
    assert filter_scope(df, None, INVENTORY_COLUMNS).count() == 4


def test_filter_list_exclude_and_keep_nulls(spark):
    df = _rows(spark)
    assert filter_list(df, "engine", ["mysql"], exclude=True).count() == 1
    assert filter_list(df, "engine", ["mysql"], exclude=True, keep_nulls=True).count() == 2
    assert filter_list(df, "engine", []).count() == 4


def test_drill_groups_the_next_level(spark):
    got = drill(_rows(spark), ["engine", "accountid", "dbinstanceidentifier"], ["mysql"], [F.count(F.lit(1)).alias("n")])
    assert sorted(tuple(r) for r in got.collect()) == [("a1", 1), ("a2", 1)]


def test_keys_and_labels(spark):
    got = _rows(spark).select(instance_key(), is_cluster(), engine_in_region("mysql", "us-east-1")).collect()
    assert [tuple(r) for r in got] == [
        ("a1|db1|us-east-1", "true", "mysql"),
        ("a1|db2|eu-west-1", "false", None),
        ("a2|db3|us-east-1", "false", "mysql"),
        (None, "false", None),
    ]
    label = spark.range(1).select(window_label(date(2024, 12, 1))).first()[0]
    assert label == "01-Nov-2024 - 01-Dec-2024"


def test_scoped_tables_narrow_every_report(spark):
    root = os.path.join(data_root(), "sf0.01")
    everything = inventory_reports.instances_by_account_region(spark, root).collect()
    region = everything[0].region
    scoped = FleetTables(spark, root, scope=Scope(regions=[region]))
    got = inventory_reports.instances_by_account_region(spark, scoped).collect()
    assert got and all(r.region == region for r in got)
    assert sorted(map(tuple, got)) == sorted(tuple(r) for r in everything if r.region == region)
    spend = cost_reports.monthly_spend(spark, FleetTables(spark, root, scope=Scope(regions=[region])), by="region")
    assert {r.group_value for r in spend.collect()} <= {region}


def test_tag_scope_keeps_tagged_instances(spark):
    root = os.path.join(data_root(), "sf0.01")
    tagged = {r.dbinstancearn for r in inventory_reports.tag_filtered_instances(spark, root, tag="env:prod").collect()}
    scoped = FleetTables(spark, root, scope=Scope(tag="env:prod"))
    rows = inventory_reports.inventory_day_rows(spark, scoped).collect()
    arns = {f"arn:aws:rds:{r.region}:{r.accountid}:db:{r.dbinstanceidentifier}" for r in rows}
    assert rows and arns == tagged


def test_snapshot_writer_round_trip_and_account_day_rerun(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    instances = FleetTables(spark, root).instances
    path = os.path.join(scratch_dir, f"snapshots-{uuid.uuid4().hex}")
    write_snapshots(instances, path)
    back = read_snapshots(spark, path, partitions=["payer_id", "year", "month", "day", "accountid"])
    assert back.columns == instances.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, instances.collect()))
    one = instances.filter(F.col("collection_date").startswith("2024-11-29")).limit(1).collect()[0]
    rerun = instances.filter(
        (F.col("accountid") == one.accountid) & F.col("collection_date").startswith("2024-11-29")
    ).limit(1)
    write_snapshots(rerun, path)
    back = read_snapshots(spark, path, partitions=["payer_id", "year", "month", "day", "accountid"])
    same_day = back.filter((F.col("accountid") == one.accountid) & (F.col("day") == "29") & (F.col("month") == "11"))
    assert same_day.count() == 1
    assert back.count() == instances.count() - instances.filter(
        (F.col("accountid") == one.accountid) & (F.col("day") == "29") & (F.col("month") == "11")
    ).count() + 1


def test_published_membership_gives_the_same_reports(spark, scratch_dir):
    from fleetlens.plans import backup_reports
    from fleetlens.plans.refresh import publish_membership

    root = os.path.join(data_root(), "odd")
    path = publish_membership(spark, root, os.path.join(scratch_dir, f"membership-{uuid.uuid4().hex}"))
    tables = FleetTables(spark, root, membership_path=path)
    for job in (inventory_reports.inventory_day_rows, inventory_reports.version_kpis, backup_reports.backup_kpis,
                backup_reports.backup_rollup, inventory_reports.cluster_membership):
        plain = sorted(map(repr, job(spark, root).collect()))
        published = sorted(map(repr, job(spark, tables).collect()))
        assert plain == published
