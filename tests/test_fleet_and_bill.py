"""Reports that join the published views, the bill and the history, over rows
made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_report_values import bill, instance, snapshot, written_tables

from fleetlens.operators import costs as O
from fleetlens.operators.filters import Scope
from fleetlens.plans import billing_history, cost_allocation, fleet_changes, inventory_reports, published
from fleetlens.sources.tables import FleetTables

AS_OF, DAY = "2024-05-20", "2024-05-18"


def arn(name: str) -> str:
    return f"arn:aws:rds:us-east-1:111:db:{name}"


def tagged(name: str, *tags: tuple[str, str | None], day: str = DAY, account: str = "111", **more):
    folders = {"payer_id": "900", "year": day[:4], "month": day[5:7], "day": day[8:10]}
    return instance(account, name, "mysql", "8.0.36", day, dbinstancearn=arn(name), taglist=list(tags), **more) | folders


def line(month: str, resource: str | None, cost: str, **more):
    return bill(month, "111", "InstanceUsage:db.m5.large", cost) | {"line_item_resource_id": resource} | more


def action(name: str, what: str | None, day: str):
    return {
        "resourceidentifier": arn(name), "action": what, "region": "us-east-1", "accountid": "111", "collection_date": day,
        "payer_id": "900", "year": day[:4], "month": day[5:7], "day": day[8:10],
    }


TABLES = {
    "organization": [{"id": "111", "name": "alpha"}, {"id": "222", "name": "beta"}],
    "account_map": [{"account_id": "111", "account_name": "alpha"}, {"account_id": "333", "account_name": "billed only"}],
    "engine_versions": [{"engine": "mysql", "engineversion": "8.0.36", "majorengineversion": "8.0", "status": "available"}],
    "major_versions": [
        {
            "engine": "mysql",
            "majorengineversion": "8.0",
            "supportedenginelifecycles": [
                ("open-source-rds-standard-support", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
            ],
        }
    ],
    "db_instances": [
        tagged("web", ("team", "red"), ("env", "prod"), day="2024-05-10"),
        tagged("web", ("team", "blue"), ("team", "amber"), ("Team", "zinc")),
        tagged("web", ("team", "blue"), ("team", "amber"), ("Team", "zinc")),  # read again
        tagged("job", ("team", ""), ("env", "prod")),
        tagged("old", ("team", "red"), day="2024-05-01"),
        # after the report day
        tagged("new", ("env", "test"), day="2024-05-19"),
        instance("222", "other", "postgres", "16.1", "2024-05-02", dbinstancearn="arn:x", region="eu-west-1"),
    ],
    "db_snapshots": [snapshot("111", "web")],
    "maintenance_actions": [
        action("web", "system-update", "2024-05-10"),
        action("web", "system-update", DAY),
        action("job", "db-upgrade", DAY),
        action("old", "db-upgrade", "2024-05-01"),  # longer ago than two weeks
    ],
    "billing_items": [
        line("2024-04", arn("web"), "40"),
        line("2024-04", arn("web"), "2.5"),
        line("2024-04", arn("job"), "7"),
        line("2024-04", arn("gone"), "3"),
        line("2024-04", "arn:aws:rds:us-east-1:111:cluster:c1", "11"),
        line("2024-04", None, "-1"),
        line("2024-04", "", "0.5"),
        line("2024-03", arn("web"), "30"),
        line("2024-02", arn("web"), "99"),  # before the three months
        line("2024-04", arn("web"), "1000", line_item_operation="EKSPod-EC2"),
        bill("2024-04", "333", "InstanceUsage:db.m5.large", "6") | {"line_item_resource_id": arn("far")},
    ],
}


@pytest.fixture(scope="module")
def root(spark, scratch_dir):
    return written_tables(spark, scratch_dir, TABLES)


def test_overview_of_each_account_comes_from_the_newest_refresh(spark, root, scratch_dir):
    store = os.path.join(scratch_dir, f"store-{uuid.uuid4().hex}")
    as_of, day = dt.date.fromisoformat(AS_OF), dt.date(2024, 5, 18)
    published.publish_refresh(spark, root, store, as_of)
    first = published.PublishedDatasets.latest(spark, store, as_of)
    overview = published.account_overview(spark, root, store, AS_OF)
    # account: day, instances, past support, coverage, pending, storage advice, cost of April
    assert {r.accountid: tuple(r)[1:] for r in overview.collect()} == {
        "111": (day, 2, 2, pytest.approx(2 / 3), 2, 0, Decimal("63")),
        "222": (dt.date(2024, 5, 2), 1, 0, 0.0, 0, 0, Decimal("0")),
        "333": (None, 0, 0, None, 0, 0, Decimal("6")),
    }
    # only published files are read, all of the later refresh
    second = published.PublishedDatasets.latest(spark, store, as_of)
    folders = {path for path, _ in second.datasets.values()}
    assert folders.isdisjoint(path for path, _ in first.datasets.values())
    assert all(any(folder in file for folder in folders) for file in overview.inputFiles())
    assert {r.month for r in second.table("inventory").select("month").collect()} == {"05", None}
    with pytest.raises(LookupError):
        published.PublishedDatasets.latest(spark, store, dt.date(2020, 1, 1))


def test_scope_lists_reach_single_reports(spark, root):
    for scope, instances in ((Scope(instances=["web"]), 1), (Scope(tags=["env:prod"]), 2), (Scope(tags=["env:none"]), 0)):
        assert inventory_reports.fleet_kpis(spark, FleetTables(spark, root, scope=scope), as_of=AS_OF).first()[0] == instances


def test_periods_of_a_configuration(spark):
    runs = [
        ("a", 1, "1.0", "small"), ("a", 2, "1.0", "small"), ("a", 2, "1.0", "small"), ("a", 3, None, "small"),
        ("a", 9, "1.0", "small"), ("a", 10, "1.1", "small"), ("a", 11, "1.0", "small"), ("a", 12, "1.0", "large"),
        ("b", 5, "1.0", "small"), ("c", 1, None, None),
    ]
    df = spark.createDataFrame(runs, "id string, day int, version string, size string")
    got = {tuple(r) for r in fleet_changes.periods(df, ["id"], "day", ["version", "size"]).collect()}
    assert got == {
        ("a", "1.0", "small", 1, 9, 3),
        ("a", "1.1", "small", 10, 10, 1),
        ("a", "1.0", "small", 11, 11, 1),
        ("a", "1.0", "large", 12, 12, 1),
        ("b", "1.0", "small", 5, 5, 1),
    }


def test_each_month_is_allocated_whole(spark, root):
    got = {tuple(r) for r in cost_allocation.tag_cost_allocation(spark, root, as_of=AS_OF).collect()}
    april, march = dt.date(2024, 4, 1), dt.date(2024, 3, 1)
    assert got == {
        (april, "tagged", "blue", Decimal("42.5")),
        (april, "untagged", None, Decimal("7")),
        (april, "not_in_inventory", None, Decimal("9")),
        (april, "shared", None, Decimal("10.5")),
        (march, "tagged", "blue", Decimal("30")),
    }


def test_billed_and_collected_instances(spark, root):
    got = {r.instance_arn[-4:]: tuple(r)[1:] for r in cost_allocation.bill_reconciliation(spark, root, dt.date(2024, 5, 1)).collect()}
    assert got[":web"] == ("only_collected", 0, 2, Decimal("0"))
    april = {r.instance_arn[-4:]: tuple(r)[1:] for r in cost_allocation.bill_reconciliation(spark, root, as_of=AS_OF).collect()}
    assert april == {
        ":web": ("only_billed", 1, 0, Decimal("1042.5")),
        ":job": ("only_billed", 1, 0, Decimal("7")),
        "gone": ("only_billed", 1, 0, Decimal("3")),
        ":far": ("only_billed", 1, 0, Decimal("6")),
    }


def test_only_delivered_periods_are_renewed(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, f"summary-{uuid.uuid4().hex}")
    day = dt.date.fromisoformat(AS_OF)
    lines = FleetTables(spark, root).billing_items
    billing_history.refresh_billing_summary(lines.where("line_item_unblended_cost > 5"), path, day)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    for _ in range(2):  # the second time changes nothing
        billing_history.refresh_billing_summary(lines.where("billing_period = '2024-04'"), path, day)
        stored = billing_history.stored_billing_summary(spark, path, day, lines)
        costs = {r.period: (r.cost, r.version > 1) for r in stored.groupBy("period").agg(F.sum("unblended_cost").alias("cost"), F.max("version").alias("version")).collect()}
        assert costs == {"2024-02": (99, False), "2024-03": (30, False), "2024-04": (Decimal("69"), True)}
    assert all(os.path.getmtime(f) == time for f, time in before.items())


def test_sums_of_the_bill_are_kept_without_its_texts(spark, root):
    """Texts in every sum would fill the memory of the tasks that read the bill."""
    lines = FleetTables(spark, root).billing_items.where("line_item_unblended_cost = 7")
    places = [("x", None), (None, "x"), ("", "x"), ("x", None)]
    rows = None
    for start, end in places:
        row = lines.withColumns({"product_from_location": F.lit(start).cast("string"), "product_to_location": F.lit(end).cast("string")})
        rows = row if rows is None else rows.unionByName(row)
    summary = O.billing_summary(rows, dt.date.fromisoformat(AS_OF))
    got = {(r.product_from_location, r.product_to_location): r.unblended_cost for r in summary.collect()}
    assert got == {("x", None): 14, (None, "x"): 7, ("", "x"): 7}
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = summary._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)
    sums = [step for step in plan.splitlines() if "Aggregate" in step and "sum(" in step]
    assert sums and not any("item_description" in step for step in sums)


def test_resources_are_counted_over_any_span(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"resources-{uuid.uuid4().hex}")

    def lines(period: str, first: int, last: int, product: str = "db"):
        return spark.range(first, last).select(
            F.lit(product).alias("line_item_product_code"),
            F.lit(period).alias("billing_period"),
            F.concat(F.lit("r"), "id").alias("line_item_resource_id"),
        )

    few = lines("2024-01", 0, 2, "few").union(spark.createDataFrame([("few", "2024-01", ""), ("few", "2024-01", None)]))
    billing_history.add_resource_summaries(lines("2024-01", 0, 60_000).union(few), path)
    before = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    billing_history.add_resource_summaries(lines("2024-02", 40_000, 100_000), path)
    assert before <= set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    got = {tuple(r)[:3]: r.resource_id_count for r in billing_history.resource_counts(spark, path).collect()}
    exact = {
        ("db", "2024-01", "2024-01"): 60_000,
        ("db", "2024-02", "2024-02"): 60_000,
        ("db", "2024-01", "2024-02"): 100_000,
        ("few", "2024-01", "2024-01"): 3,
        ("few", "2024-01", "2024-02"): 3,
    }
    assert got == {span: pytest.approx(n, rel=0.01) for span, n in exact.items()}
