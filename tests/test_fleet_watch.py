"""Collection gaps, unusual spend, due upgrades and numeric version verdicts,
over rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from test_report_values import bill, instance, snapshot, written_tables

from fleetlens.plans import fleet_watch
from fleetlens.plans.inventory_reports import version_compliance_numeric

AS_OF, DAY = "2024-05-20", "2024-05-18"  # the 30 days begin with 2024-04-19


def on(day: str, cost: str | None, account: str = "111", **more):
    start = dt.datetime.fromisoformat(f"{day}T23:30:00+00:00")
    return bill("2024-05", account, "InstanceUsage:db.m5.large", cost or "0") | {
        "line_item_usage_start_date": start, "line_item_unblended_cost": cost and Decimal(cost),
    } | more


def major(engine: str, version: str, end: dt.datetime | None):
    start = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    life = [("open-source-rds-standard-support", start, end)] if end else None
    return {"engine": engine, "majorengineversion": version, "supportedenginelifecycles": life}


def catalog(engine: str, major_version: str, version: str, status: str = "available"):
    return {"engine": engine, "majorengineversion": major_version, "engineversion": version, "status": status}


def utc(year: int) -> dt.datetime:
    return dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc)


TABLES = {
    "organization": [{"id": "111", "name": "alpha"}, {"id": "999", "name": "silent"}],
    "db_instances": [
        instance("111", "old", "postgres", "11.22-rds.20240418"),
        instance("111", "old", "postgres", "11.22-rds.20240418"),  # the same row twice
        instance("111", "last", "postgres", "16.1"),
        instance("111", "minor", "postgres", "13.9"),
        instance("111", "odd", "custom", "x.1"),
        instance("111", "old", "postgres", "11.22", day="2024-04-19"),
        instance("222", "gone", "postgres", "13.15", day="2024-03-01"),
        instance("333", "new", "postgres", "13.15", day="2024-05-19"),
    ],
    "db_snapshots": [snapshot("111", "old", "2024-05-02"), snapshot("111", "old", "2024-05-03")],
    "engine_versions": [
        catalog("postgres", "11", "11.22-rds.20240418", "deprecated"),
        catalog("postgres", "13", "13.9"),
        catalog("postgres", "13", "13.15"),
        catalog("postgres", "14", "14.2", "deprecated"),
        catalog("postgres", "15", "15.3"),
        catalog("postgres", "15", "15.10"),
        catalog("postgres", "16", "16.1"),
        catalog("custom", "x", "x.1"),
    ],
    "major_versions": [
        major("postgres", "11", utc(2023)), major("postgres", "13", utc(2025)), major("postgres", "14", utc(2030)),
        major("postgres", "15", utc(2027)), major("postgres", "16", utc(2028)), major("custom", "x", utc(2024)),
    ],
    "billing_items": [
        *[on(f"2024-04-{d:02}", "10") for d in range(1, 31)],
        on("2024-05-01", "11.5"),  # above ten by more than 1 and without spread before
        on("2024-05-02", "10.9"),
        on("2024-05-03", "10"), on("2024-05-03", "40"), on("2024-05-03", None),
        on("2024-05-03", "900", line_item_line_item_type="Tax"),
        on("2024-05-19", "2", account="222"),
        on("2024-03-22", "5", account="333"),  # before the first day that counts
    ],
}


@pytest.fixture(scope="module")
def root(spark, scratch_dir):
    return written_tables(spark, scratch_dir, TABLES)


def test_collection_gaps(spark, root):
    got = {(r.accountid, r.feed): tuple(r)[2:] for r in fleet_watch.collection_health(spark, root, as_of=AS_OF).collect()}
    assert len(got) == 12
    assert got["111", "instances"] == (dt.date(2024, 5, 18), 2, 28)
    assert got["111", "snapshots"] == (dt.date(2024, 5, 3), 2, 15)
    assert got["222", "instances"] == (dt.date(2024, 3, 1), 0, 30)
    # delivered after the day only, and never
    assert got["333", "instances"] == got["999", "clusters"] == (None, 0, 30)


def test_unusual_spend(spark, root):
    rows = fleet_watch.spend_anomalies(spark, root, as_of=AS_OF).collect()
    got = {(r.account_id, r.usage_day.isoformat()): (r.cost, r.baseline, r.anomaly) for r in rows}
    assert len(rows) == len(got) == 60 and min(got)[1] == "2024-04-20"
    assert got["111", "2024-05-01"] == (Decimal("11.5"), 10.0, True)
    assert got["111", "2024-05-02"][2] is False
    assert got["111", "2024-05-03"][::2] == (Decimal(50), True)
    assert got["111", "2024-05-04"][::2] == (Decimal(0), False)
    assert got["222", "2024-05-19"] == (Decimal(2), 0.0, True)


def test_due_upgrades(spark, root):
    """15 stays supported beyond two years, 14 would but is not available, 16 is not the nearest."""
    got = {r.dbinstanceidentifier: tuple(r)[5:] for r in fleet_watch.upgrade_plan(spark, root, as_of=AS_OF).collect()}
    assert got == {
        "old": ("11", "2023-06-01", -354, "15", "15.10"),
        "minor": ("13", "2025-06-01", 377, "15", "15.10"),
        "odd": ("x", "2024-06-01", 12, None, None),
    }
    later = fleet_watch.upgrade_plan(spark, root, as_of=AS_OF, horizon="2029-01-01").collect()
    assert {r.dbinstanceidentifier: r.target_major_version for r in later} == dict.fromkeys(["old", "minor", "odd", "last"])


def test_minor_versions_as_numbers(spark, root):
    got = {r.dbinstanceidentifier: tuple(r)[6:] for r in version_compliance_numeric(spark, root, as_of=AS_OF).collect()}
    assert got["old"] == ("11.22-rds.20240418", "11.22-rds.20240418", 112200, 112200, "True", "True")
    assert got["minor"][:5] == ("13.9", "13.15", 130900, 131500, "False")


def test_empty_tables(spark, scratch_dir):
    empty = written_tables(spark, scratch_dir, {})
    for report in (fleet_watch.collection_health, fleet_watch.spend_anomalies, fleet_watch.upgrade_plan, version_compliance_numeric):
        assert report(spark, empty).count() == 0
