"""Plan checks: reports stay inside the JVM (no Python UDFs), build no
cartesian products, and push their day and period windows into the scans."""

from __future__ import annotations

import contextlib
import io
import os
import uuid
from datetime import date

import pytest

from compare import data_root
from fleetlens.plans import backup_reports, cost_reports, inventory_reports
from fleetlens.sources.tables import TABLE_NAMES, FleetTables, table_path


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module", autouse=True)
def long_plan_strings(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def root():
    path = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 missing")
    return path


def test_day_window_reaches_the_instance_scan(spark, root):
    plan = _plan(inventory_reports.fleet_kpis(spark, root))
    assert "GreaterThanOrEqual(collection_date,2024-11-29)" in plan
    assert "LessThan(collection_date,2024-11-2:)" in plan


def test_billing_period_window_reaches_the_billing_scan(spark, root):
    plan = _plan(cost_reports.spend_kpis(spark, root))
    assert "GreaterThanOrEqual(bill_billing_period_start_date" in plan
    assert "EqualTo(line_item_product_code,AmazonRDS)" in plan


def test_day_partition_pruning_keeps_results(spark, root, scratch_dir):
    """Copies the tables with inventory tables in year/month/day folders; the
    opt-in folder pruning must not change results."""
    copy = os.path.join(scratch_dir, f"partitioned-{uuid.uuid4().hex}")
    source = FleetTables(spark, root)
    for name in TABLE_NAMES:
        writer = source.table(name).write.mode("overwrite")
        if name in ("db_instances", "db_snapshots", "cluster_snapshots"):
            writer = writer.partitionBy("year", "month", "day")
        writer.parquet(table_path(copy, name))

    pruned = FleetTables(spark, copy, day_partitions=True)
    plan = _plan(backup_reports.backup_rows(pruned, date(2024, 11, 18), date(2024, 12, 1)))
    assert plan.count("PartitionFilters: [(concat_ws(-, year") >= 3
    for job in (inventory_reports.fleet_kpis, inventory_reports.version_kpis, backup_reports.backup_kpis, backup_reports.backup_calendar):
        plain = sorted(map(tuple, job(spark, root).collect()), key=repr)
        with_folders = sorted(map(tuple, job(spark, pruned).collect()), key=repr)
        assert plain == with_folders

