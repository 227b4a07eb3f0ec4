"""Detail and trend reports over the rows of the gauge tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from test_report_values import AS_OF, DAY, TABLES, instance, snapshot, values, written_tables

from fleetlens.plans import backup_reports, fleet_hygiene, inventory_reports

MAY_18 = dt.date(2024, 5, 18)


@pytest.fixture(scope="module")
def root(spark, scratch_dir):
    support = [
        ("open-source-rds-standard-support", dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)),
        ("open-source-rds-extended-support", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2027, 2, 28, tzinfo=dt.timezone.utc)),
    ]
    majors = [{"engine": "mysql", "majorengineversion": "8.0", "supportedenginelifecycles": support}]
    pending = {"payer_id": "900", "region": "us-east-1", "collection_date": DAY, "description": "patch"}
    actions = [
        pending | {"accountid": "111", "resourceidentifier": "arn:i1", "action": "os-upgrade", "currentapplydate": "2024-06-01"},
        pending | {"accountid": "222", "resourceidentifier": "arn:i2", "action": "db-upgrade"},
    ]
    named = [row | {"payer_id": "900", "dbinstancearn": f"arn:{row['dbinstanceidentifier']}"} for row in TABLES["db_instances"]]
    return written_tables(spark, scratch_dir, TABLES | {"db_instances": named, "major_versions": majors, "maintenance_actions": actions})


@pytest.mark.parametrize(
    "job, expected",
    [
        (inventory_reports.engine_mix, [("mysql", 1), ("postgres", 3)]),
        (inventory_reports.daily_instance_counts, [(MAY_18, "mysql", 1), (MAY_18, "postgres", 3)]),
        (
            inventory_reports.encryption_by_engine,
            [("mysql", "Encrypted", 1), ("postgres", "Encrypted", 2), ("postgres", "Unencrypted", 1)],
        ),
        (inventory_reports.auto_backup_by_engine, [("mysql", 1, 0, 1, 100.0), ("postgres", 2, 1, 3, pytest.approx(200 / 3))]),
        (
            inventory_reports.auto_backup_status_14d,
            [("mysql", "BackupEnabled", 1), ("postgres", "BackupEnabled", 2), ("postgres", "BackupNotEnabled", 1)],
        ),
        (
            inventory_reports.instances_by_account_region,
            [("alpha", "us-east-1", 1), ("beta", "us-east-1", 2), ("gamma", "us-east-1", 1)],
        ),
        (inventory_reports.fleet_distribution, [(1, "beta", 2, 2, 50.0), (2, "alpha", 1, 1, 25.0), (3, "gamma", 1, 1, 25.0)]),
        (backup_reports.backup_trend, [(MAY_18, 0.5)]),
        (backup_reports.backup_coverage_by_engine, [("mysql", 1.0), ("postgres", pytest.approx(1 / 3))]),
        (
            backup_reports.backup_coverage_by_account_region,
            [("alpha", "us-east-1", 1.0), ("beta", "us-east-1", 0.5), ("gamma", "us-east-1", 0.0)],
        ),
    ],
)
def test_summaries(spark, root, job, expected):
    assert sorted(values(job(spark, root, as_of=AS_OF))) == expected


def test_month_to_date_compares_the_same_days(spark, root):
    found = values(backup_reports.backup_month_to_date(spark, root, as_of=AS_OF), "accountname", "prev_coverage", "cur_coverage", "change")
    assert sorted(found) == [("alpha", 0.5, 1.0, 1.0), ("beta", 1.0, 0.5, -0.5), ("gamma", 0.0, 0.0, None)]


def test_support_of_each_instance(spark, root):
    columns = ["dbinstanceidentifier", "standard_support_end", "extended_support_end", "rds_support_status"]
    found = sorted(values(inventory_reports.support_summary(spark, root, as_of=AS_OF), *columns))
    assert found[0] == ("i1", "2024-02-29", "2027-02-28", "Extended Support")
    # engines without known dates count as supported
    assert found[1:] == [(name, None, None, "Standard Support") for name in ("i2", "i3", "i4")]


def test_pending_actions_of_each_instance(spark, root):
    found = values(inventory_reports.pending_maintenance(spark, root, DAY), "dbinstanceidentifier", "action", "row_count", "dated_count")
    assert sorted(found, key=repr) == [("i1", "os-upgrade", 1, 1), ("i2", "db-upgrade", 1, 0), ("i3", None, 1, 0), ("i4", None, 1, 0)]


def test_certificates_of_each_instance(spark, root):
    found = values(inventory_reports.certificate_status_detail(spark, root, as_of=AS_OF), "dbinstanceidentifier", "cert_status")
    assert found == [("i1", "Active"), ("i2", "Expired"), ("i3", "Expired"), ("i4", "Expired")]


def test_snapshot_chosen_each_day(spark, root):
    found = values(backup_reports.backup_history(spark, root, as_of=AS_OF), "dbinstanceidentifier", "dbsnapshotidentifier", "fresh")
    assert sorted(found, key=repr) == [("i1", f"i1-{DAY}", 1), ("i2", None, 0), ("i3", f"i3-{DAY}", 1), ("i4", None, 0)]


def test_tags_and_snapshots_are_kept_in_order(spark, scratch_dir):
    def tagged(name, *tags, **more):
        return instance("111", name, "mysql", "8.0.36", taglist=list(tags) or None, **more)

    def kept(name, number, created, kind="automated"):
        return snapshot("111", name) | {"dbsnapshotidentifier": f"{name}-{number}", "snapshotcreatetime": created, "snapshottype": kind}

    tables = {
        "db_instances": [
            tagged("a", ("Team", "Red"), ("team ", "red"), ("env", None), backupretentionperiod=3),
            tagged("a", ("Team", "Red"), backupretentionperiod=3),
            tagged("b", ("team", "blue"), ("", "x")),
            tagged("c", ("env", " ")),
            tagged("d"),
        ],
        "db_snapshots": [
            kept("a", 1, "2024-05-18T01:00:00Z"), kept("a", 2, "2024-05-10T01:00:00Z"), kept("a", 2, "2024-05-10T01:00:00Z"),
            kept("a", 3, "2024-01-01T01:00:00Z", "manual"), kept("a", 4, None), kept("gone", 1, "2024-05-01T01:00:00Z"),
        ],
    }
    root = written_tables(spark, scratch_dir, tables)
    assert sorted(values(fleet_hygiene.tag_compliance(spark, root, as_of=AS_OF)), key=repr) == [
        ("team", 2, 0.5, 3, 3, 2),
        (None, 2, 0.5, 0, 0, 0),
    ]
    # source, snapshots, automated, newest and oldest age, retention, overdue
    assert sorted(tuple(r)[3:] for r in fleet_hygiene.snapshot_retention(spark, root, as_of=AS_OF).collect()) == [
        ("a", 4, 3, 0, 138, 3, 1),
        ("gone", 1, 1, 17, 17, None, 0),
    ]
    empty = written_tables(spark, scratch_dir, {})
    assert values(fleet_hygiene.tag_compliance(spark, empty, as_of=AS_OF)) == [(None, 0, None, 0, 0, 0)]
