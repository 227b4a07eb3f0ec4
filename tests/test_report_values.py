"""Reports over a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql.types import _parse_datatype_string

from fleetlens.operators.filters import Scope
from fleetlens.plans import backup_reports, cost_reports, inventory_reports
from fleetlens.sources.schemas import TABLE_SCHEMAS
from fleetlens.sources.tables import TABLE_NAMES, FleetTables, table_path

AS_OF, DAY = "2024-05-20", "2024-05-18"


def instance(account, name, engine, version, day=DAY, **more):
    return {
        "accountid": account,
        "dbinstanceidentifier": name,
        "engine": engine,
        "engineversion": version,
        "region": "us-east-1",
        "collection_date": day,
        "backupretentionperiod": 7,
    } | more


def snapshot(account, name, day=DAY):
    return {
        "accountid": account,
        "dbinstanceidentifier": name,
        "region": "us-east-1",
        "dbsnapshotidentifier": f"{name}-{day}",
        "snapshotcreatetime": f"{day}T00:00:00+00:00",
        "snapshottype": "automated",
        "snapshottarget": "region",
        "status": "available",
        "collection_date": day,
    }


def bill(month, account, usage_type, cost, engine="MySQL", region="us-east-1"):
    start = dt.datetime.fromisoformat(f"{month}-01T00:00:00+00:00")
    return {
        "billing_period": month,
        "bill_billing_period_start_date": start,
        "bill_payer_account_id": "900",
        "line_item_usage_start_date": start + dt.timedelta(days=4),
        "line_item_usage_account_id": account,
        "line_item_line_item_type": "Usage",
        "line_item_product_code": "AmazonRDS",
        "line_item_usage_type": usage_type,
        "line_item_operation": "CreateDBInstance:0002",
        "product": {"region": region, "database_engine": engine},
        "line_item_unblended_cost": Decimal(cost),
    }


NAMES = [("111", "alpha"), ("222", "beta"), ("333", "gamma")]

TABLES = {
    "organization": [{"id": i, "name": n} for i, n in NAMES],
    "account_map": [{"account_id": i, "account_name": n} for i, n in NAMES],
    "engine_versions": [
        {"engine": e, "engineversion": v, "majorengineversion": m, "status": "available"}
        for e, v, m in [
            ("mysql", "8.0.36", "8.0"),
            ("mysql", "8.0.35", "8.0"),
            ("mysql", "5.7.44", "5.7"),
            ("postgres", "16.3", "16"),
            ("postgres", "16.1", "16"),
            ("postgres", "15.5", "15"),
            ("postgres", "15.4", "15"),
        ]
    ],
    "db_instances": [
        instance(
            "111", "i1", "mysql", "8.0.36", autominorversionupgrade=True, publiclyaccessible=False, storageencrypted=True,
            multiaz=True, databaseinsightsmode="advanced", certificatedetails={"validtill": "2025-01-01T00:00:00+00:00"},
        ),
        instance(
            "222", "i2", "postgres", "15.4", autominorversionupgrade=False, publiclyaccessible=True, storageencrypted=False,
            multiaz=False, databaseinsightsmode="standard", certificatedetails={"validtill": "2024-01-01T00:00:00+00:00"},
            backupretentionperiod=0,
        ),
        instance("222", "i3", "postgres", "16.1", storageencrypted=True),
        instance("333", "i4", "postgres", "16.3", storageencrypted=True),
        # April: the month before, for the changes between months
        instance("111", "i1", "mysql", "8.0.36", "2024-04-10"),
        instance("111", "i1", "mysql", "8.0.36", "2024-04-11"),
        instance("222", "i2", "postgres", "15.4", "2024-04-10"),
        instance("333", "i4", "postgres", "16.3", "2024-04-10"),
    ],
    "db_snapshots": [
        snapshot("111", "i1"),
        snapshot("222", "i3"),
        snapshot("111", "i1", "2024-04-10"),
        snapshot("222", "i2", "2024-04-10"),
    ],
    "billing_items": [
        bill("2024-03", "111", "InstanceUsage:db.m5.large", "40"),
        bill("2024-03", "222", "RDS:StorageUsage", "10", "PostgreSQL"),
        bill("2024-04", "111", "InstanceUsage:db.m5.large", "50"),
        bill("2024-04", "222", "RDS:StorageUsage", "5", "PostgreSQL", "eu-west-1"),
        bill("2024-04", "222", "RDS:ChargedBackupUsage", "8", "PostgreSQL", "eu-west-1"),
        bill("2024-04", "222", "ExtendedSupport:Yr1-Yr2:PostgreSQL11", "20", "PostgreSQL", "eu-west-1"),
    ],
}


def written_tables(spark, scratch_dir, tables):
    """A folder with every input table, those not in ``tables`` empty."""
    root = os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}")
    for name in TABLE_NAMES:
        schema = _parse_datatype_string(TABLE_SCHEMAS[name])
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(root, name))
    return root


@pytest.fixture(scope="module")
def root(spark, scratch_dir):
    return written_tables(spark, scratch_dir, TABLES)


@pytest.fixture(scope="module")
def empty_root(spark, scratch_dir):
    return written_tables(spark, scratch_dir, {})


def values(df, *columns):
    """Rows in their order, as tuples."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


@pytest.mark.parametrize(
    "major_lag, minor_lag, major_ok, minor_ok",
    [
        (0, 0, 3, 2),  # 15.4 is behind 16; 15.4 and 16.1 are behind 15.5 and 16.3
        (1, 0, 4, 2),
        (0, 1, 3, 4),
    ],
)
def test_version_gauges(spark, root, major_lag, minor_lag, major_ok, minor_ok):
    [row] = inventory_reports.version_kpis(spark, root, major_lag, minor_lag, as_of=AS_OF).collect()
    assert (row.instances, row.auto_minor_count, row.auto_minor_pct) == (4, 1, 25.0)
    assert (row.major_ok_count, row.minor_ok_count) == (major_ok, minor_ok)
    assert (row.major_ok_pct, row.minor_ok_pct) == (25.0 * major_ok, 25.0 * minor_ok)


def test_compliance_pages_continue_each_other(spark, root):
    pages = [inventory_reports.version_compliance_page(spark, root, page=p, page_size=3, as_of=AS_OF) for p in (1, 2, 3)]
    columns = ["row_number", "dbinstanceidentifier", "major_status", "minor_status"]
    assert [values(p, *columns) for p in pages] == [
        [(1, "i1", "True", "True"), (2, "i2", "False", "False"), (3, "i3", "True", "False")],
        [(4, "i4", "True", "True")],
        [],
    ]


def test_security_gauges(spark, root):
    """An instance counts as public unless it is known not to be: i3 and i4 do not say."""
    [row] = inventory_reports.security_kpis(spark, root, as_of=AS_OF).collect()
    assert row.asDict() == {
        "instances": 4,
        "public_count": 3,
        "unencrypted_count": 1,
        "encrypted_count": 3,
        "multiaz_count": 1,
        "advanced_count": 1,
        "active_cert_count": 1,
        "encrypted_pct": 75.0,
        "active_cert_pct": 25.0,
    }


def test_backup_gauges(spark, root):
    assert values(backup_reports.backup_kpis(spark, root, as_of=AS_OF)) == [(dt.date(2024, 5, 18), 4, 1, 2, 0.5)]


@pytest.mark.parametrize(
    "by, expected",
    [
        ("engine", [(1, "mysql", 1.0, 0.5, "full"), (2, "postgres", 1 / 3, 0.5, "low")]),
        ("region", [(1, "us-east-1", 0.5, 0.5, "medium")]),
        ("account", [(1, "alpha", 1.0, 0.5, "full"), (2, "beta", 0.5, 0.5, "medium"), (3, "gamma", 0.0, 0.5, "low")]),
    ],
)
def test_backup_leaders_best_first(spark, root, by, expected):
    assert values(backup_reports.backup_leaders(spark, root, by, as_of=AS_OF)) == expected


def test_backup_movers_need_a_base(spark, root):
    """alpha rises from a half to all, beta falls from all to a half, gamma had none to compare with."""
    assert sorted(values(backup_reports.backup_movers(spark, root, as_of=AS_OF))) == [
        ("bottom", 1, "beta", 1.0, 0.5, -0.5),
        ("top", 1, "alpha", 0.5, 1.0, 1.0),
    ]


def test_backup_rollup_levels(spark, root):
    rows = backup_reports.backup_rollup(spark, root, as_of=AS_OF)
    found = values(rows, "level", "accountname", "dbinstanceidentifier", "instances", "avg_coverage", "row_count")
    assert sorted(found, key=repr) == [
        ("account", "alpha", None, 1, 1.0, 1),
        ("account", "beta", None, 2, 0.5, 2),
        ("account", "gamma", None, 1, 0.0, 1),
        ("detail", "alpha", "i1", 1, 1.0, 1),
        ("detail", "beta", "i2", 1, 0.0, 1),
        ("detail", "beta", "i3", 1, 1.0, 1),
        ("detail", "gamma", "i4", 1, 0.0, 1),
        ("total", None, None, 4, 0.5, 4),
    ]


def test_totals_of_an_empty_window(spark, empty_root):
    [total] = backup_reports.backup_rollup(spark, empty_root, as_of=AS_OF).collect()
    assert (total.level, total.instances, total.avg_coverage, total.row_count) == ("total", 0, None, 0)
    assert len(backup_reports.backup_calendar(spark, empty_root, as_of=AS_OF).collect()) == 1
    assert [r.level for r in cost_reports.spend_rollup(spark, empty_root, as_of=AS_OF).collect()] == ["total"]


def test_spend_gauges_compare_the_last_two_whole_months(spark, root):
    found = {r.category: (float(r.prev_cost), float(r.cur_cost), r.change) for r in cost_reports.spend_kpis(spark, root, as_of=AS_OF).collect()}
    assert found == {
        "total": (50.0, 83.0, 0.66),
        "storage": (10.0, 5.0, -0.5),
        "backup": (0.0, 8.0, None),
        "instance": (40.0, 50.0, 0.25),
    }


@pytest.mark.parametrize(
    "by, group, cost", [("engine", "MySQL", 50), ("account", "alpha", 50), ("region", "us-east-1", 50), ("payer", "900", 83)]
)
def test_top_spender_of_the_latest_month(spark, root, by, group, cost):
    [row] = cost_reports.top_spender(spark, root, by, as_of=AS_OF).collect()
    assert (row.group_value, row.cost) == (group, cost)


def test_extended_support_by_period(spark, root):
    rows = cost_reports.extended_support_by_period(spark, root, as_of=AS_OF).collect()
    assert [(r[0], float(r[-1])) for r in rows if r[-1]] == [("2024-04", 20.0)]


@pytest.mark.parametrize(
    "job",
    [
        backup_reports.backup_view,
        backup_reports.instance_backup_freshness,
        inventory_reports.tags_view,
        inventory_reports.instance_support_status,
        inventory_reports.tag_filtered_instances,
        inventory_reports.filter_values,
        cost_reports.cost_summary_view,
        cost_reports.billing_summary_view,
        cost_reports.resource_usage_view,
        cost_reports.usage_type_categories,
    ],
)
def test_no_rows_outside_the_scope(spark, root, job):
    assert job(spark, FleetTables(spark, root, scope=Scope(regions=["nowhere"]))).isEmpty()


def test_scope_by_account_name(spark, root):
    beta = FleetTables(spark, root, scope=Scope(account_names=["beta"]))
    assert {r.accountid for r in backup_reports.backup_view(spark, beta).collect()} == {"222"}
    offered = {(r.field, r.value) for r in inventory_reports.filter_values(spark, beta).collect()}
    assert offered == {("accountid", "222"), ("accountname", "beta"), ("region", "us-east-1"), ("engine", "postgres")}
    assert {r.account_name for r in cost_reports.cost_summary_view(spark, beta, AS_OF).collect()} == {"beta"}
